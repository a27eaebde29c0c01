"""Size estimates used to choose between execution plans. They affect performance, never results."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

MAX_GROUP_ROWS_SETTING = "spark.tripweave.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 500_000

# Expected sample size for a group at the row limit, which estimates its size to within about 10%.
_SAMPLE_ROWS_AT_LIMIT = 100

# Enough to sample at least a few hundred keys per partition.
_SAMPLED_BYTES_PER_PARTITION = 16 << 10

# Typical size of a Parquet row group, the smallest unit that a scan can assign to a task.
_ROW_GROUP_BYTES = 128 << 20


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that a single task may process."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_num_partitions(df: DataFrame, rows_per_task: int) -> int:
    """Compute a partition count for a materialized table that keeps the rows per task bounded as it grows."""
    return max(
        2,
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(df.count() / rows_per_task),
    )


def create_session_with_split_size(
    spark: SparkSession, max_split_bytes: int
) -> SparkSession:
    """Return a session with file splits of at most ``max_split_bytes``, cloning ``spark`` rather than modifying it."""
    if (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
        <= max_split_bytes
    ):
        return spark
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    session.conf.set("spark.sql.files.maxPartitionBytes", max_split_bytes)
    return session


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def is_broadcastable(df: DataFrame, num_copies: int = 1) -> bool:
    """Return whether ``num_copies`` of ``df`` fit within :func:`get_broadcast_threshold`, based on plan statistics."""
    return not df.isStreaming and num_copies * _estimate_size_bytes(
        df
    ) <= get_broadcast_threshold(df.sparkSession)


def is_shuffle_free(df: DataFrame) -> bool:
    """Return whether ``df`` is a batch DataFrame with no shuffle in its plan, so recomputing it costs only a scan."""
    return (
        not df.isStreaming
        and "- Exchange " not in df._jdf.queryExecution().executedPlan().toString()
    )


def estimate_hot_key_shares(keys_df: DataFrame) -> dict[int, float]:
    """Return the keys that exceed an average shuffle partition's row count, each with its fraction of all rows.

    Estimated by sampling ``keys_df``, a single column without nulls. There cannot be more hot keys than partitions.
    """
    num_partitions = get_shuffle_partitions(keys_df.sparkSession)
    fraction = min(
        1.0,
        num_partitions
        * _SAMPLED_BYTES_PER_PARTITION
        / max(1, _estimate_size_bytes(keys_df)),
    )
    key_counts = keys_df.toDF("key").sample(fraction, seed=0).rollup("key").count()
    top_counts = dict(
        key_counts.orderBy(desc("count")).limit(num_partitions + 1).collect()
    )
    total = top_counts.pop(None, 0)
    return {
        key: count / total
        for key, count in top_counts.items()
        if count * num_partitions > total
    }


def has_large_groups(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any key has too many rows for one task. Pass a materialized table, as this scans the keys once."""
    if is_broadcastable(df):
        return False
    max_rows = get_max_group_rows(df.sparkSession)
    fraction = min(1.0, _SAMPLE_ROWS_AT_LIMIT / max_rows)
    key_counts = df.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
    return not key_counts.where(col("count") > max_rows * fraction).isEmpty()


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition a materialized table of a few large rows if it is too small for a scan to use all cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if _estimate_size_bytes(df) >= num_cores * _ROW_GROUP_BYTES
        else df.repartition(num_cores, key)
    )
