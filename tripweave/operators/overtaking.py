"""Detect overtaking: hops that depart later and arrive earlier than another hop between the same two stops."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    lit,
    sequence,
    shiftright,
    struct,
    when,
)

from tripweave.functions.clock import SERVICE_DAY_LIMIT_S
from tripweave.operators.run_times import STOP_PAIR_KEYS, TIME_COLUMNS
from tripweave.scaling.joins import lookup_join
from tripweave.scaling.ordering import get_top_n_per_key
from tripweave.scaling.scratch import materialize


def _count_nested_intervals(hops: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each key and distinct ``from_s`` to ``to_s`` interval, count the key's hops strictly nested inside it.

    This avoids a self-join. One arrival time is less than another if and only if it has a 0 at the highest
    bit where they differ. So for each bit, hops are grouped by their higher bits, and a running sum in
    descending departure order counts the hops with a 0 for each hop with a 1. Each window partition has at
    most one row per second. ``best_later_s`` and ``worst_earlier_s`` prune each hop to the few bits where
    it can affect the result.
    """

    def leading_bits(column: str) -> Column:
        return call_function("shiftright", col(column), col("bit"))

    arrival_prefix = leading_bits("to_s")
    may_be_overtaken = leading_bits("best_later_s") < arrival_prefix
    may_overtake = arrival_prefix < leading_bits("worst_earlier_s")
    is_relevant_bit = when(col("is_set"), may_be_overtaken).otherwise(may_overtake)
    hop_bits = (
        hops.groupBy(*keys, *TIME_COLUMNS, "best_later_s", "worst_earlier_s")
        .count()
        .withColumn(
            "bit", explode(sequence(lit(0), lit(SERVICE_DAY_LIMIT_S.bit_length() - 1)))
        )
        .withColumns(
            {
                "above": shiftright(arrival_prefix, 1),
                "is_set": arrival_prefix.bitwiseAND(1) == 1,
            }
        )
        .where(is_relevant_bit)
    )
    group_keys = [*keys, "bit", "above"]
    departures = hop_bits.groupBy(*group_keys, "from_s").agg(
        F.sum(when(~col("is_set"), col("count"))).alias("lower"),
        collect_list(when(col("is_set"), col("to_s"))).alias("higher_ends"),
    )
    later_window = (
        Window.partitionBy(*group_keys)
        .orderBy(desc("from_s"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        departures.withColumn("nested", F.sum("lower").over(later_window))
        .where(col("nested").isNotNull())
        .withColumn("to_s", explode("higher_ends"))
        .groupBy(*keys, *TIME_COLUMNS)
        .agg(F.sum("nested").alias("nested"))
    )


def _find_earliest_later_arrivals(hops: DataFrame) -> DataFrame:
    """For each stop pair and departure time, find the earliest arrivals among later departures.

    ``best`` is the earliest arrival and its trip, and ``second_s`` is the earliest arrival of any other trip.
    """
    arrivals = hops.groupBy(*STOP_PAIR_KEYS, "from_s", "trip_id").agg(
        F.min("to_s").alias("to_s")
    )
    earliest_arrivals = get_top_n_per_key(
        arrivals, [*STOP_PAIR_KEYS, "from_s"], ["to_s", "trip_id"], 2
    )
    preceding_window = (
        Window.partitionBy(*STOP_PAIR_KEYS)
        .orderBy(desc("from_s"), "rank")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    # When an arrival and the running minimum belong to different trips, the later one is a runner-up candidate.
    runner_up_s = when(
        col("best.trip_id") != col("trip_id"), greatest("best.to_s", "to_s")
    )
    return (
        earliest_arrivals.withColumn(
            "best", F.min(struct("to_s", "trip_id")).over(preceding_window)
        )
        .withColumn("second_s", F.min(runner_up_s).over(preceding_window))
        .where(col("rank") == 1)
        .select(*STOP_PAIR_KEYS, "from_s", "best", "second_s")
    )


def find_overtaken_hops(hops: DataFrame) -> DataFrame:
    """Find hops overtaken by other trips between the same stops, with the overtaker count and maximum time saved."""
    valid_hops = hops.where(col("run_s") >= 0).drop("run_s")

    # Overtaking is rare, so first filter to the departure times involved in it.
    departures = valid_hops.groupBy(*STOP_PAIR_KEYS, "from_s").agg(
        F.min("to_s").alias("soonest_s"), F.max("to_s").alias("latest_s")
    )
    preceding_window = Window.partitionBy(*STOP_PAIR_KEYS).rowsBetween(
        Window.unboundedPreceding, -1
    )
    candidate_departures = (
        departures.withColumn(
            "best_later_s",
            F.min("soonest_s").over(preceding_window.orderBy(desc("from_s"))),
        )
        .withColumn(
            "worst_earlier_s",
            F.max("latest_s").over(preceding_window.orderBy("from_s")),
        )
        .where(
            (col("best_later_s") < col("latest_s"))
            | (col("soonest_s") < col("worst_earlier_s"))
        )
        .select(*STOP_PAIR_KEYS, "from_s", "best_later_s", "worst_earlier_s")
    )
    candidate_hops = materialize(
        lookup_join(
            valid_hops,
            candidate_departures,
            [*STOP_PAIR_KEYS, "from_s"],
            spread_by=["trip_id"],
        )
    )

    overtaken_hops = candidate_hops.where(col("best_later_s") < col("to_s"))
    total_counts = _count_nested_intervals(candidate_hops, STOP_PAIR_KEYS)
    # A circular trip with non-monotonic times can appear to overtake itself.
    trip_pair_keys = ["trip_id", *STOP_PAIR_KEYS]
    repeated_pairs = (
        candidate_hops.groupBy(*trip_pair_keys).count().where(col("count") > 1)
    )
    same_trip_counts = _count_nested_intervals(
        lookup_join(candidate_hops, repeated_pairs, trip_pair_keys, "left_semi"),
        trip_pair_keys,
    ).withColumnRenamed("nested", "own")
    hops_with_counts = (
        lookup_join(overtaken_hops, total_counts, [*STOP_PAIR_KEYS, *TIME_COLUMNS])
        .join(same_trip_counts, [*trip_pair_keys, *TIME_COLUMNS], "left")
        .withColumn("overtakers", col("nested") - coalesce("own", lit(0)))
        .where(col("overtakers") > 0)
    )
    hops_with_arrivals = lookup_join(
        hops_with_counts,
        _find_earliest_later_arrivals(candidate_hops),
        [*STOP_PAIR_KEYS, "from_s"],
    )
    overtaker_arrival_s = when(
        col("best.trip_id") == col("trip_id"), col("second_s")
    ).otherwise(col("best.to_s"))
    saved_s = (col("to_s") - overtaker_arrival_s).alias("saved_s")
    return hops_with_arrivals.select(
        "trip_id", "segment_no", *STOP_PAIR_KEYS, *TIME_COLUMNS, "overtakers", saved_s
    )
