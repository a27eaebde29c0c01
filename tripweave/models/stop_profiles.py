"""Cluster stops by their hourly service distribution: peak-only, all-day, night and so on."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    map_from_entries,
    sequence,
    struct,
    transform,
)

from tripweave.functions.clock import HOUR_S, count_elapsed_periods
from tripweave.operators.calls import Calls
from tripweave.scaling.scratch import materialize


def build_stop_profiles(calls: Calls) -> DataFrame:
    """Return each stop's number of ``calls`` and its ``profile``, the fraction of calls in each hour of the day."""
    hourly = (
        calls.distinct()
        .groupBy(
            "stop_id", (count_elapsed_periods("time_s", HOUR_S) % 24).alias("hour")
        )
        .count()
    )
    stop_counts = hourly.groupBy("stop_id").agg(
        F.sum("count").alias("calls"),
        map_from_entries(collect_list(struct("hour", "count"))).alias("by_hour"),
    )
    hours = sequence(lit(0), lit(23))
    shares = transform(
        hours, lambda hour: coalesce(col("by_hour")[hour], lit(0)) / col("calls")
    )
    return stop_counts.select("stop_id", "calls", shares.alias("profile"))


def cluster_profiles(profiles: DataFrame, num_clusters: int = 8) -> DataFrame:
    """Add each profile's k-means ``cluster``, from 0 to ``num_clusters - 1``."""
    profiles = materialize(profiles)
    # Spark's k-means fails unless there are at least two distinct points.
    if not profiles.agg(F.min("profile") != F.max("profile")).first()[0]:
        return profiles.withColumn("cluster", lit(0))
    vectors = profiles.withColumn("features", array_to_vector(col("profile")))
    model = KMeans(
        k=num_clusters, maxIter=100, tol=1e-3, seed=0, predictionCol="cluster"
    ).fit(vectors)
    return model.transform(vectors).drop("features")
