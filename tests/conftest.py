"""Shared fixtures for Spark sessions and input datasets.

A test marked ``job(NAME)`` receives that job's ``result`` for each ``folder``. Small jobs use only about one
core each, so they run concurrently in the background, and the tests that read their results are ordered last.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.odd_tables import generate_edge_case_tables
from tests.plan_checks import assert_scalable_plan, checking_written_plans
from tests.small_feeds import make_area
from tests.support import create_session_with_conf, get_shared_tables_dir, write_tables
from tripweave.plans import catalog
from tripweave.scaling.sizing import MAX_GROUP_ROWS_SETTING
from tripweave.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "4",
        # Use a large UTC offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Kiritimati",
        "spark.log.level": "FATAL",
        "spark.driver.memory": "6g",
        # The test tables are tiny, so tune the JVM for startup time over peak throughput.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.buffer.pageSize": "1m",
    }
    session = build_session("local[*]", conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def as_if_large(spark):
    """Return a session where every size check fails, forcing the salted joins and group splitting used on large feeds."""
    return create_session_with_conf(
        spark,
        {"spark.sql.autoBroadcastJoinThreshold": "-1", MAX_GROUP_ROWS_SETTING: "3"},
    )


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job by name on the given tables and the default test area."""
    return lambda job_name, tables: catalog.discover_jobs()[job_name](
        spark, write_tables(tmp_path / job_name, {"areas": [make_area()], **tables})
    )


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def setups(spark, as_if_large, odd_folder, tmp_path_factory):
    """Map each test setup name to its Spark session and input table directory."""
    return {
        "shared": (spark, get_shared_tables_dir("sf0.001")),
        "odd": (spark, odd_folder),
        "odd-as-if-large": (as_if_large, odd_folder),
        "empty": (spark, write_tables(tmp_path_factory.mktemp("empty"), {})),
    }


@pytest.fixture(params=["shared", "odd", "odd-as-if-large"])
def setup_name(request):
    return request.param


@pytest.fixture
def folder(setups, setup_name):
    return setups[setup_name][1]


def _get_job_and_setup(item) -> tuple[str, str]:
    return item.get_closest_marker("job").args[0], item.callspec.params["setup_name"]


def pytest_collection_modifyitems(items):
    items.sort(key=lambda item: item.get_closest_marker("job") is not None)


@pytest.fixture(scope="session", autouse=True)
def job_runs(request, setups):
    def run_job(job_name: str, setup_name: str):
        df = catalog.discover_jobs()[job_name](*setups[setup_name])
        assert_scalable_plan(df)
        return df.toArrow()

    required_runs = dict.fromkeys(
        _get_job_and_setup(item)
        for item in request.session.items
        if item.get_closest_marker("job")
    )
    with checking_written_plans(), ThreadPoolExecutor(max_workers=3) as pool:
        yield {key: pool.submit(run_job, *key) for key in required_runs}
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request, job_runs, setup_name):
    """Return the marked job's full result as an Arrow table."""
    return job_runs[_get_job_and_setup(request.node)].result()
