"""Jobs that extract timetables from a feed and keep them up to date."""

import datetime
import itertools
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, explode, lit, size

from tripweave.functions.parsing import parse_service_date
from tripweave.operators import calendar, corrections, operator_feeds, timetables
from tripweave.operators.feed_subset import extract_area_feed
from tripweave.operators.losses import build_timetables_with_metrics
from tripweave.operators.timetables import ROUTE_ENTRY_KEYS
from tripweave.plans.steps import (
    DEFAULT_DATE,
    resolve_output_dir,
    publish_timetables_for_date,
    select_timetable_trips_for_date,
    write_and_read_json_lines,
    get_active_trips,
)
from tripweave.scaling.joins import lookup_join
from tripweave.scaling.scratch import materialize
from tripweave.schemas import (
    FEED_COLUMNS,
    REQUIRED_FEED_COLUMNS,
    ROUTE_ENTRIES_SCHEMA,
    TIMETABLE_KEYS,
)
from tripweave.sources import timetable_json
from tripweave.sources.csv_records import BAD_QUOTING
from tripweave.sources.dated_table import DatedTable
from tripweave.sources.feed_csv import (
    read_quarantined_lines,
    read_feed_table,
    write_feed_table,
)
from tripweave.sources.keyed_table import KeyedTable
from tripweave.sources.tables import open_tables, read_feed
from tripweave.sources.timetable_site import read_site
from tripweave.sources.versions import publish

STORED_CALLS_SCHEMA = (
    "trip_id string, stop_sequence int, stop_id string, departure_time string, "
    "update_id long, issued_at timestamp, action string"
)


def extract_timetables(
    spark: SparkSession,
    feed_dir: str,
    output_dir: str | None = None,
    date: str = DEFAULT_DATE,
    areas_dir: str | None = None,
) -> DataFrame:
    """Write a JSON timetable for each configured bus route and station from a directory of GTFS files.

    ``areas``, ``area_routes`` and ``stop_aliases`` are read from ``areas_dir``, which defaults to ``feed_dir``.
    Returns entry and stop event counts per timetable, computed from the written files. A rerun
    overwrites the previous output.

    Malformed feed lines are written to the output's ``quarantine`` directory. The ``totals`` in the output manifest
    count the trips and stop times dropped because of missing aliases, and those without a valid time.
    """
    output_path = resolve_output_dir(spark, output_dir)
    observation = Observation()
    required_columns = {
        name: REQUIRED_FEED_COLUMNS[name]
        for name in ("stop_times", "trips", "calendar_dates")
    }
    feed = read_feed(spark, feed_dir, f"{output_path}/quarantine", **required_columns)
    settings = open_tables(spark, areas_dir or feed_dir)
    entries = build_timetables_with_metrics(
        select_timetable_trips_for_date(feed, settings, date),
        feed.stop_times,
        settings.stop_aliases,
        observation,
    )
    expected_timetables = timetables.get_expected_timetables(
        settings.areas, settings.area_routes
    )
    timetable_json.write_timetable_arrays(
        entries, expected_timetables, output_path, totals=observation
    )
    return timetables.compute_timetable_sizes(
        timetable_json.read_timetable_arrays(spark, output_path)
    )


def read_damaged_feed(
    spark: SparkSession,
    feed_dir: str,
    output_dir: str | None = None,
    table: str = "stop_times",
) -> DataFrame:
    """Read a CSV table with stray quotes and mixed line endings, keeping valid records and reporting malformed lines.

    Unparseable lines are returned in ``bad_line``, with all other columns null. These lines, and those with
    the wrong number of fields, are also quarantined in ``output_dir`` with their line numbers.
    """
    quarantine_dir = resolve_output_dir(spark, output_dir)
    records = read_feed_table(spark, feed_dir, table, quarantine_dir).select(
        *FEED_COLUMNS[table]
    )
    unparseable_lines = read_quarantined_lines(spark, quarantine_dir, table).where(
        col("fault") == BAD_QUOTING
    )
    return records.unionByName(
        unparseable_lines.select(col("line").alias("bad_line")),
        allowMissingColumns=True,
    )


def publish_timetables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    date: str = DEFAULT_DATE,
    days: int = 2,
) -> DataFrame:
    """Publish each day's timetables at stable paths with an index, so viewers do not need to list directories.

    The last ``days`` dates up to ``date`` are published in order, so ``changed`` flags the timetables that differ
    from the previous day. A daily run only needs ``days=1``. Entries are counted from the files in the index,
    so a previously published timetable that is no longer configured still has a row, with zero entries.
    """
    tables = open_tables(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir)
    for days_ago in reversed(range(days)):
        publish_timetables_for_date(
            tables,
            output_path,
            f"{parse_service_date(date) - datetime.timedelta(days_ago):%Y%m%d}",
        )
    sizes = timetables.compute_timetable_sizes(read_site(spark, output_path))
    return sizes.select(
        *TIMETABLE_KEYS,
        "type",
        "service_date",
        "files",
        "entries",
        "stop_events",
        "changed",
    )


def route_timetable(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    date: str = DEFAULT_DATE,
) -> DataFrame:
    """List the date's trips on each area's configured bus routes, with departures at the area's aliased stops.

    Entries are written as JSON Lines for lookup by area and route.
    """
    tables = open_tables(spark, data_dir)
    trips = get_active_trips(tables, date)
    entries = timetables.route_timetable(
        trips, tables.stop_times, tables.area_routes, tables.stop_aliases
    )
    return write_and_read_json_lines(entries, output_dir, "area_id", "route_id")


def station_timetable(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    date: str = DEFAULT_DATE,
) -> DataFrame:
    """List the date's trips through each area's station, with departures at the area's aliased rail stops.

    Entries are written as JSON Lines for lookup by area.
    """
    tables = open_tables(spark, data_dir)
    trips = get_active_trips(tables, date)
    entries = timetables.build_station_timetable(
        trips, tables.stop_times, tables.areas, tables.stop_aliases
    )
    return write_and_read_json_lines(entries, output_dir, "area_id")


def network_timetable(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    date: str = DEFAULT_DATE,
) -> DataFrame:
    """Write the date's timetable for every route in the feed as JSON Lines, using the feed's stop names."""
    tables = open_tables(spark, data_dir)
    entries = timetables.network_timetable(
        get_active_trips(tables, date), tables.stop_times, tables.stops
    )
    return write_and_read_json_lines(entries, output_dir, "route_id")


def read_operator_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw CSV files from multiple transit operators, using each file's own header."""
    return operator_feeds.parse_feed_records(open_tables(spark, data_dir).feed_files)


def operator_feed_timetables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    date: str = DEFAULT_DATE,
) -> DataFrame:
    """Write the date's timetables from multiple operators' raw feeds, for lookup by feed and route."""
    entries = operator_feeds.build_operator_timetables(
        open_tables(spark, data_dir).feed_files, date
    )
    return write_and_read_json_lines(entries, output_dir, "feed_id", "route_id")


def area_feed_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the subset of the feed needed by the study areas as CSV, and return row counts by table and id."""
    tables = open_tables(spark, data_dir, all_columns=True)
    subset = extract_area_feed(tables, tables.areas, tables.area_routes)
    with publish(spark, resolve_output_dir(spark, output_dir)) as version:
        for table_name, df in subset.items():
            write_feed_table(df, version.folder, table_name)

    def read_written_ids(table_name: str) -> DataFrame:
        id_col = FEED_COLUMNS[table_name][0]
        df = read_feed_table(spark, version.folder, table_name, columns=[id_col])
        return df.select(lit(table_name).alias("table_name"), col(id_col).alias("id"))

    ids = reduce(DataFrame.union, map(read_written_ids, subset))
    return ids.groupBy("table_name", "id").agg(count("*").alias("row_count"))


def backfill_route_timetables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rewrite_date: str | None = None,
    dates_per_commit: int = 14,
) -> DataFrame:
    """Backfill route timetables for every date in the feed, and return counts by date, area and route.

    Dates are committed in batches of ``dates_per_commit``, and a restart writes only uncommitted
    dates, plus ``rewrite_date``. A trip has the same stops on all its dates, so the stop times
    are read only once.
    """
    tables = open_tables(spark, data_dir)
    store = DatedTable(
        spark,
        resolve_output_dir(spark, output_dir),
        f"{ROUTE_ENTRIES_SCHEMA}, service_date date",
    )
    # Safe to collect: at most one row per calendar day.
    feed_dates = {
        row.service_date
        for row in calendar.get_feed_dates(tables.calendar_dates).collect()
    }
    pending_dates = (feed_dates - store.finished_dates()) | (
        {parse_service_date(rewrite_date)} if rewrite_date else set()
    )
    if pending_dates:
        calendars = calendar.build_shared_calendars(
            tables.trips, tables.calendar_dates, ["route_id", "trip_id"]
        )
        entries = timetables.route_timetable(
            tables.trips, tables.stop_times, tables.area_routes, tables.stop_aliases
        )
        dates_by_calendar = calendars.dates.groupBy("calendar_id").agg(
            collect_list("service_date").alias("days")
        )
        trip_dates = lookup_join(
            calendars.members, dates_by_calendar, ["calendar_id"]
        ).drop("calendar_id")
        # Cluster by route: a route's entries are similar, so each date's output compresses better.
        dated_entries = entries.join(trip_dates, ["route_id", "trip_id"]).hint(
            "rebalance", "route_id"
        )
        dated_entries = materialize(
            dated_entries.sortWithinPartitions(*ROUTE_ENTRY_KEYS)
        )
        for date_batch in itertools.batched(sorted(pending_dates), dates_per_commit):
            store.write(
                dated_entries.withColumn("service_date", explode("days")).drop("days"),
                date_batch,
            )
    return (
        store.read()
        .groupBy("service_date", "area_id", "route_id")
        .agg(count("*").alias("entries"), F.sum(size("stops")).alias("stop_events"))
    )


def apply_stop_time_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge operators' upserts and deletes into a stored table with one row per call, and return it.

    The first run initialises the table from ``stop_times``; later runs write only the changes.
    Deletes are kept as tombstones, so an older correction that arrives in a later run is ignored.
    """
    tables = open_tables(spark, data_dir)
    store = KeyedTable(
        spark,
        resolve_output_dir(spark, output_dir),
        STORED_CALLS_SCHEMA,
        corrections.CALL_KEYS,
    )
    if not store.exists():
        null_update_columns = dict.fromkeys(
            ("update_id", "issued_at", "action"), lit(None)
        )
        store.replace(
            corrections.deduplicate_calls(tables.stop_times).withColumns(
                null_update_columns
            )
        )
    store.merge(
        corrections.filter_newer_updates(
            corrections.get_latest_updates(tables.stop_time_updates), store.read()
        )
    )
    return (
        store.read()
        .where(~col("action").eqNullSafe(corrections.DELETE))
        .drop("issued_at", "action")
    )


def refresh_route_timetables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    date: str = DEFAULT_DATE,
) -> DataFrame:
    """Incrementally refresh stored route timetables with all corrections so far, and return the changed entries.

    The first run for a date stores a full extraction. After that, only trips affected by corrections
    are rebuilt, and only changed entries are written.
    """
    tables = open_tables(spark, data_dir)
    trips = get_active_trips(tables, date)
    store = KeyedTable(
        spark,
        f"{resolve_output_dir(spark, output_dir)}/{date}",
        ROUTE_ENTRIES_SCHEMA,
        ROUTE_ENTRY_KEYS,
    )

    def build_entries(stop_times: DataFrame) -> DataFrame:
        return timetables.route_timetable(
            trips, stop_times, tables.area_routes, tables.stop_aliases
        )

    if not store.exists():
        store.replace(build_entries(tables.stop_times))
    latest_updates = materialize(
        corrections.get_latest_updates(tables.stop_time_updates)
    )
    rebuilt_entries = build_entries(
        corrections.apply_trip_updates(tables.stop_times, latest_updates)
    )
    stored_entries = store.read().join(latest_updates, "trip_id", "left_semi")
    changes = materialize(
        corrections.diff_entries(
            stored_entries, rebuilt_entries, list(ROUTE_ENTRY_KEYS)
        )
    )
    is_deleted = col("new_stops").isNull()
    store.merge(
        changes.where(~is_deleted).withColumnRenamed("new_stops", "stops"),
        cleared=changes.where(is_deleted),
    )
    return changes.select(*ROUTE_ENTRY_KEYS, "change", "old_stops", "new_stops")
