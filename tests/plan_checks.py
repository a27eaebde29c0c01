"""Check physical plans for operators that would not scale to a large feed."""

import re
from contextlib import contextmanager
from unittest import mock

from pyspark.sql.classic.dataframe import DataFrame

_UNSCALABLE_OPERATOR_PATTERN = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|Exchange SinglePartition"
)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string. After ``collect``, this is the final adaptive (AQE) plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_plan_node_paths(df: DataFrame) -> list[tuple]:
    """Return the path from the root to each node of the physical plan. Requires AQE to be disabled."""
    paths = [(df._jdf.queryExecution().executedPlan(),)]
    for path in paths:
        children = path[-1].children()
        paths += [(*path, children.apply(index)) for index in range(children.size())]
    return paths


def assert_scalable_plan(df: DataFrame) -> None:
    """Assert that the plan has no cross or nested loop join, row-at-a-time Python UDF or single-partition shuffle."""
    assert not _UNSCALABLE_OPERATOR_PATTERN.findall(get_physical_plan(df))


@contextmanager
def checking_written_plans():
    """Run ``assert_scalable_plan`` on every intermediate table and output written within the context."""
    original_write = DataFrame.write.fget

    def checked_write(df: DataFrame):
        assert_scalable_plan(df)
        return original_write(df)

    with mock.patch.object(DataFrame, "write", property(checked_write)):
        yield
