"""Check that a sorted table avoids shuffles in downstream jobs and lets lookups skip most of the data."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when

from tests.plan_checks import get_physical_plan, get_plan_node_paths
from tests.support import (
    assert_matches_reference_sql,
    assert_same_rows,
    create_session_with_conf,
    get_shared_tables_dir,
)
from tripweave.operators import stop_times, timetables
from tripweave.plans import schedule, stored, tracing
from tripweave.plans.steps import DEFAULT_DATE, get_active_trips
from tripweave.scaling.sizing import MAX_GROUP_ROWS_SETTING
from tripweave.sources.sorted_table import MAX_FILTER_KEYS, SortedTable
from tripweave.sources.tables import open_tables

STATIC_PLAN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}
TRIPS = 20_000
CALLS_PER_TRIP = 10
ROW_GROUP_ROWS = 2000


@pytest.fixture(scope="module")
def session(spark):
    return create_session_with_conf(spark, STATIC_PLAN_CONF)


@pytest.fixture(scope="module")
def store(session, tmp_path_factory):
    calls_df = session.range(TRIPS * CALLS_PER_TRIP).selectExpr(
        f"string(id % {TRIPS}) AS trip_id",
        f"string(id DIV {TRIPS} + 1) AS stop_sequence",
        "string(id) AS stop_id",
        "'08:00:00' AS departure_time",
    )
    table = SortedTable(session, str(tmp_path_factory.mktemp("it's sorted")))
    table.write(calls_df, "trip_id", ROW_GROUP_ROWS)
    return table


def count_scanned_rows(df):
    df.collect()
    scans = (
        node
        for *_, node in get_plan_node_paths(df)
        if node.nodeName().startswith("Scan parquet")
    )
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def count_stop_times_shuffles(df):
    paths = [
        path
        for path in get_plan_node_paths(df)
        if re.match(r"FileScan.*stop_sequence", path[-1].simpleString(99))
    ]
    assert paths
    return sum("Exchange" in node.nodeName() for path in paths for node in path)


def test_single_trip_lookup_scans_few_pages_of_one_row_group(store):
    num_row_groups = sum(
        pq.read_metadata(file).num_row_groups
        for file in Path(store.path).rglob("*.parquet")
    )
    assert num_row_groups >= 100
    assert (
        CALLS_PER_TRIP
        <= count_scanned_rows(store.lookup(["12345"]))
        <= ROW_GROUP_ROWS / 5
    )


def test_bloom_filters_skip_row_groups_for_missing_trips(store):
    missing_ids = [f"{number}x" for number in range(1000, 9000, 1000)]
    assert count_scanned_rows(store.lookup(missing_ids)) <= ROW_GROUP_ROWS / 10
    no_bloom_session = create_session_with_conf(
        store.spark, {**STATIC_PLAN_CONF, "parquet.filter.bloom.enabled": "false"}
    )
    assert (
        count_scanned_rows(
            SortedTable(no_bloom_session, store.path).lookup(missing_ids)
        )
        > ROW_GROUP_ROWS / 5
    )


def test_point_and_bulk_lookups_return_same_trips(store):
    point_lookup_df = stop_times.fetch_trips(store, ["7", "7", "07"])
    expected = [
        ("7", [(str(7 + TRIPS * call), "08:00:00") for call in range(CALLS_PER_TRIP)]),
        ("07", []),
    ]
    assert_same_rows(point_lookup_df, expected)
    trip_ids_df = store.spark.range(2 * MAX_FILTER_KEYS).selectExpr(
        "IF(id = 0, '07', string(id))"
    )
    bulk_lookup_df = stop_times.fetch_trips(store, trip_ids_df)
    assert_same_rows(
        [row for row in bulk_lookup_df.collect() if row.trip_id in ("7", "07")],
        expected,
    )
    assert count_stop_times_shuffles(bulk_lookup_df) == 0


def test_hot_key_is_stored_outside_buckets(spark, tmp_path):
    session = create_session_with_conf(
        spark, {**STATIC_PLAN_CONF, MAX_GROUP_ROWS_SETTING: "5000"}
    )
    calls_df = session.range(60_000).withColumn(
        "stop_id", when(col("id") % 3 > 0, col("id") % 2000).otherwise(-1)
    )
    table = SortedTable(session, str(tmp_path))
    table.write(calls_df, "stop_id", ROW_GROUP_ROWS)
    assert table.lookup([-1, 5]).count() == 20_020 and table.read().count() == 60_000
    assert table.lookup(session.range(-1, 1500)).count() == 50_000
    assert count_scanned_rows(table.lookup([5])) <= ROW_GROUP_ROWS / 5
    assert (
        max(pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet"))
        < 15_000
    )


def test_joins_and_windows_do_not_shuffle_stop_times_after_ingest(session, tmp_path):
    source_dir = get_shared_tables_dir("sf0.001")
    stored_dir = str(tmp_path)
    stored.store_feed(session, source_dir, stored_dir)
    tables = open_tables(session, stored_dir)
    assert (
        count_stop_times_shuffles(
            timetables.join_stop_times(
                tables.stop_times, get_active_trips(tables, DEFAULT_DATE)
            )
        )
        == 0
    )
    assert count_stop_times_shuffles(stored.route_segments(session, source_dir)) == 0
    for job in (schedule.trip_departures, schedule.trip_segments):
        assert (
            count_stop_times_shuffles(job(session, source_dir)),
            count_stop_times_shuffles(job(session, stored_dir)),
        ) == (1, 0)
    assert "Exchange" not in get_physical_plan(schedule.trip_spans(session, stored_dir))
    assert_matches_reference_sql(
        schedule.trip_segments(session, stored_dir), source_dir, "trip_segments"
    )
    assert_matches_reference_sql(
        tracing.resolve_stops(session, stored_dir), source_dir, "resolve_stops"
    )
