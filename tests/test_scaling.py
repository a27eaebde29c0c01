"""Tests for the utilities that mitigate data skew from hot keys."""

import random
import re
from itertools import zip_longest
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    spark_partition_id,
    when,
)

from tests.plan_checks import get_physical_plan
from tests.support import (
    assert_same_rows,
    create_session_with_conf,
    get_shared_tables_dir,
)
from tests.volume import run_with_shuffle_count
from tripweave.operators import graphs, patterns
from tripweave.operators.calls import Calls
from tripweave.operators.positions import build_axis_segments
from tripweave.plans import drawing, schedule, service, tracing
from tripweave.plans.steps import get_viewer_entries
from tripweave.scaling import ordering
from tripweave.scaling.joins import (
    NUM_SALTS,
    prefiltered_semi_join,
    prefilter_by_bitmap,
    lookup_join,
    self_join_pairs,
)
from tripweave.scaling.scratch import LoopState, materialize
from tripweave.scaling.sizing import (
    MAX_GROUP_ROWS_SETTING,
    has_large_groups,
    estimate_hot_key_shares,
)
from tripweave.sources.tables import open_tables

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
}


def make_skewed_facts_df(session, num_rows=60_000):
    """Build a skewed fact table in which a third of the rows have key 0."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    return session.range(num_rows, numPartitions=8).withColumn("key", key)


def make_aggregated_lookup_df(session):
    return (
        session.range(60_000)
        .groupBy(col("id").alias("key"))
        .agg(count("*").alias("value"))
    )


def max_partition_rows(df):
    return max(
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    )


def test_salted_join_spreads_hot_key_across_partitions(spark):
    session = create_session_with_conf(
        spark, {**NO_BROADCAST_CONF, "spark.sql.adaptive.enabled": "false"}
    )
    joined_df = lookup_join(
        make_skewed_facts_df(session),
        make_aggregated_lookup_df(session),
        ["key"],
        spread_by=["id"],
    )
    assert joined_df.count() == 60_000
    assert max_partition_rows(joined_df) < 3 * 20_000 / NUM_SALTS
    hot_key_counts = (
        joined_df.groupBy(spark_partition_id())
        .agg(count_if(col("key") == 0).alias("hot"))
        .collect()
    )
    assert sum(row.hot > 0 for row in hot_key_counts) > 3 * NUM_SALTS


def test_only_hot_keys_are_salted(spark):
    assert estimate_hot_key_shares(
        make_skewed_facts_df(create_session_with_conf(spark, NO_BROADCAST_CONF)).select(
            "key"
        )
    ) == {0: pytest.approx(1 / 3)}


@pytest.mark.parametrize("spread_by", [[], ["id"]])
def test_join_keys_match_across_integer_widths(as_if_large, spread_by):
    lookup_df = as_if_large.range(90).select(col("id").cast("int").alias("key"))
    assert (
        lookup_join(
            make_skewed_facts_df(as_if_large, 90),
            lookup_df,
            ["key"],
            spread_by=spread_by,
        ).count()
        == 90
    )


def test_bitmap_prefilter_keeps_all_matches_with_few_false_positives(as_if_large):
    candidates = prefilter_by_bitmap(
        as_if_large.range(20_000), as_if_large.range(0, 20_000, 40), ["id"]
    ).collect()
    assert {row.id for row in candidates} >= set(range(0, 20_000, 40)) and len(
        candidates
    ) < 1000


def test_prefiltered_semi_join_is_exact_and_shuffles_few_rows(as_if_large):
    facts_df = as_if_large.range(200_000).selectExpr(
        "id", "nullif(id div 10, 0) AS key"
    )
    lookup_df = as_if_large.range(0, 20_000, 2).selectExpr("nullif(id, 0) AS key")
    matches, shuffled_rows = run_with_shuffle_count(
        lambda: prefiltered_semi_join(facts_df, lookup_df, ["key"])
    )
    assert sorted(matches["id"].to_pylist()) == [
        n for n in range(10, 200_000) if n // 10 % 2 == 0
    ]
    assert shuffled_rows < 200_000 / 2


def test_self_join_spreads_hot_key_pairs_across_partitions(spark):
    df = (
        create_session_with_conf(spark, NO_BROADCAST_CONF)
        .range(2010)
        .withColumn("key", greatest(col("id"), lit(1999)))
    )
    pairs_df = self_join_pairs(df, ["key"], spread_by=["id"])
    assert pairs_df.count() == 2000**2 + 10
    assert max_partition_rows(pairs_df) < 2000**2 / 4


def test_ride_tiles_of_long_trip_are_spread_across_partitions(spark):
    calls_df = create_session_with_conf(spark, NO_BROADCAST_CONF).range(5000)
    calls_df = calls_df.selectExpr(
        "'loop' AS trip_id",
        "id AS stop_sequence",
        "id AS time_s",
        "string(id) AS stop_id",
    )
    _, tiles_df = patterns.build_ride_tiles(Calls(materialize(calls_df), split=False))
    assert tiles_df.count() == 40 * 41 / 2 and max_partition_rows(tiles_df) < 40


def test_oversized_trip_does_not_prevent_pattern_deduplication(as_if_large):
    trips = {"a": "xy", "b": "xy", "c": "yx", "long": "xyzxy"}
    rows = [
        (trip, index, 60 * index, stop)
        for trip, stops in trips.items()
        for index, stop in enumerate(stops)
    ]
    calls_df = as_if_large.createDataFrame(
        rows, "trip_id string, stop_sequence int, time_s int, stop_id string"
    )
    expected = [
        (trip, seq, stop, next_stop)
        for trip in ("a", "c", "long")
        for seq, (stop, next_stop) in enumerate(
            zip_longest(trips[trip], trips[trip][1:]), start=1
        )
    ]
    assert_same_rows(Calls(calls_df, split=True).patterns("stop_id"), expected)


def test_longest_path_depths_of_long_chain_need_few_iterations(
    as_if_large, monkeypatch
):
    chain = [(str(node), str(node + 1)) for node in range(999)] + [
        ("999", None),
        ("3", "500"),
    ]
    cycles = [
        ("a", "b"),
        ("b", "a"),
        ("b", "c"),
        ("c", None),
        ("7", "x"),
        ("x", "y"),
        ("y", "x"),
    ]
    edges_df = as_if_large.createDataFrame(
        [(1, *edge) for edge in chain + cycles], "graph int, src string, dst string"
    )
    store_spy = mock.create_autospec(LoopState.store, side_effect=LoopState.store)
    monkeypatch.setattr(
        graphs, "LoopState", type("CountedState", (LoopState,), {"store": store_spy})
    )
    depths_df = graphs.compute_longest_path_depths(edges_df, ["graph"]).drop("graph")
    assert_same_rows(
        depths_df,
        [(str(node), node) for node in range(1000)]
        + [(node, None) for node in "abcxy"],
    )
    assert (
        sum("graph" in call.args[1].columns for call in store_spy.call_args_list) < 20
    )


def test_positions_are_not_shuffled_after_they_are_computed(spark):
    session = create_session_with_conf(spark, NO_BROADCAST_CONF)
    entries_df = get_viewer_entries(
        open_tables(session, get_shared_tables_dir("sf0.001"))
    )
    assert get_physical_plan(build_axis_segments(entries_df, [])).count(
        "Exchange"
    ) == get_physical_plan(entries_df).count("Exchange")
    plan = get_physical_plan(
        drawing.vehicle_map_points(session, get_shared_tables_dir("sf0.001"))
    )
    assert "Exchange" not in plan[: re.search("Join .*_bucket", plan).start()]


def test_unsalted_lookup_join_allows_aqe_skew_join(spark):
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    session = create_session_with_conf(spark, {**NO_BROADCAST_CONF, **skew_join_conf})

    def uses_skew_join(joined_df):
        totals_df = joined_df.groupBy("key").agg(F.sum(col("id") * col("value")))
        assert len(totals_df.collect()) == 40_001
        return "skew=true" in get_physical_plan(totals_df)

    assert uses_skew_join(
        lookup_join(
            make_skewed_facts_df(session), make_aggregated_lookup_df(session), ["key"]
        )
    )
    assert not uses_skew_join(
        make_skewed_facts_df(session).join(make_aggregated_lookup_df(session), "key")
    )


def test_detects_large_groups(spark):
    session = create_session_with_conf(
        spark, {**NO_BROADCAST_CONF, MAX_GROUP_ROWS_SETTING: "10000"}
    )
    assert has_large_groups(make_skewed_facts_df(session), ["key"])
    assert not has_large_groups(make_skewed_facts_df(session), ["id"])


def test_split_windows_match_unsplit_windows(spark):
    session = create_session_with_conf(
        spark, {"spark.sql.shuffle.partitions": "23", MAX_GROUP_ROWS_SETTING: "2"}
    )
    rng = random.Random(0)
    rows = [
        (
            rng.choice(["hot", "hot", None, str(index % 50)]),
            index or None,
            rng.choice([None] * 5 + [rng.randrange(99)]),
        )
        for index in range(300)
    ]
    df = session.createDataFrame(rows, "key string, place int, value int")
    cumulative_scans = (ordering.running_max, ordering.running_total)
    value_scans = (
        *cumulative_scans,
        ordering.first,
        ordering.last,
        ordering.previous,
        ordering.following,
    )
    scans = {
        "position": ordering.row_number_scan(),
        "total": ordering.group_sum_scan(col("value")),
        **{
            scan.__name__: scan("value")
            for scan in (
                *value_scans,
                ordering.previous_known,
                ordering.following_known,
            )
        },
    }
    unsplit_df = ordering.in_order(df, ["key"], ["place"], split=False, **scans)
    assert_same_rows(
        ordering.in_order(df, ["key"], ["place"], split=True, **scans), unsplit_df
    )


def test_date_filter_is_pushed_down_to_scan(spark):
    session = create_session_with_conf(
        spark, {"spark.sql.maxMetadataStringLength": "1000"}
    )
    assert "EqualTo(date,20161201)" in get_physical_plan(
        tracing.services_on(session, get_shared_tables_dir("sf0.001"))
    )


def test_trip_segments_shuffles_once_and_reads_four_columns(spark):
    plan = get_physical_plan(
        schedule.trip_segments(spark, get_shared_tables_dir("sf0.001"))
    )
    assert plan.count("Exchange") == 1
    assert re.search(
        r"FileScan parquet \[trip_id#\d+,stop_sequence#\d+,stop_id#\d+,departure_time#\d+\]",
        plan,
    )


def test_top_n_limit_is_applied_before_shuffle(spark):
    plan = get_physical_plan(
        service.busiest_stops(spark, get_shared_tables_dir("sf0.001"))
    )
    assert re.search("WindowGroupLimit .* Partial", plan)
