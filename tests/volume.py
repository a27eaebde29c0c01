"""Helpers that count the rows a job shuffles, using its physical plan metrics."""

from collections.abc import Callable
from threading import get_ident
from unittest import mock

import pyarrow as pa
from pyspark.sql.classic.dataframe import DataFrame


def _sum_plan_shuffle_rows(node) -> int:
    node_type = node.getClass().getSimpleName()
    if node_type == "AdaptiveSparkPlanExec":
        return _sum_plan_shuffle_rows(node.executedPlan())
    if node_type.endswith("QueryStageExec"):
        return _sum_plan_shuffle_rows(node.plan())
    records_written = (
        node.metrics().apply("shuffleRecordsWritten").value()
        if node_type == "ShuffleExchangeExec"
        else 0
    )
    children = node.children()
    return records_written + sum(
        _sum_plan_shuffle_rows(children.apply(index))
        for index in range(children.size())
    )


def _count_shuffled_rows(df: DataFrame) -> int:
    query_execution = df.select("*")._jdf.queryExecution()
    query_execution.toRdd().count()
    return _sum_plan_shuffle_rows(query_execution.executedPlan())


def run_with_shuffle_count(job: Callable[[], DataFrame]) -> tuple[pa.Table, int]:
    """Run a job and return its result and the number of rows shuffled, including for intermediate writes."""
    original_writer = DataFrame.write.fget
    thread_id = get_ident()
    shuffle_counts = []

    def counting_writer(df: DataFrame):
        if get_ident() == thread_id:
            shuffle_counts.append(_count_shuffled_rows(df))
        return original_writer(df)

    with mock.patch.object(DataFrame, "write", property(counting_writer)):
        result_df = job()
    return result_df.toArrow(), sum(shuffle_counts) + _count_shuffled_rows(result_df)
