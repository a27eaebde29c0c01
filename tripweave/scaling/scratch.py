"""Materialize intermediate tables in the cluster's shared directory, where they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tripweave import filesystem

SHARED_DIR_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_current_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    shared_dir = (
        spark.conf.get(SHARED_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_DIR_SETTING} to a folder that all executors share"
        )
    return f"file://{tempfile.gettempdir()}"


def _create_temp_dir(spark: SparkSession) -> tuple[str, Callable[[], None]]:
    temp_dir = f"{get_shared_dir(spark)}/tripweave-{uuid4().hex}"
    cleanup = filesystem.make_temporary_folder(spark, temp_dir)
    if scope := _current_scope.get():
        scope.callback(cleanup)
    return temp_dir, cleanup


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory under the shared one, deleted when the application or :func:`scratch_scope` exits."""
    return _create_temp_dir(spark)[0]


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch directories created in the block on exit, so they do not accumulate in long-running jobs."""
    with ExitStack() as scope:
        scope.callback(_current_scope.reset, _current_scope.set(scope))
        yield


def _write_and_read_parquet(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch directory and read it back.

    This truncates the lineage of a result that is reused or built iteratively, and gives the optimizer
    accurate size statistics for downstream joins.
    """
    return _write_and_read_parquet(df, create_scratch_dir(df.sparkSession))


def materialize_in_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """:func:`materialize` a DataFrame from any session of the application and read it back in ``spark``."""
    scratch_dir = create_scratch_dir(spark)
    df.write.mode("append").parquet(scratch_dir)
    return spark.read.schema(df.schema).parquet(scratch_dir)


class LoopState:
    """Materialized state of an iterative computation. Storing an iteration deletes the previous one."""

    def __init__(self) -> None:
        self._remove_previous: Callable[[], None] = lambda: None

    def store(self, df: DataFrame) -> DataFrame:
        """:func:`materialize` ``df``. The DataFrame returned by the previous call can no longer be read."""
        temp_dir, cleanup = _create_temp_dir(df.sparkSession)
        materialized_df = _write_and_read_parquet(df, temp_dir)
        self._remove_previous()
        self._remove_previous = cleanup
        return materialized_df


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each query in the block as soon as the query finishes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def materialize_and_release(df: DataFrame) -> DataFrame:
    """:func:`materialize` a small result of large shuffles, and have Spark delete the shuffle files immediately."""
    with releasing_shuffles(df.sparkSession):
        return materialize(df)
