"""Data quality checks for the feed, stop aliases and published timetables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tripweave.operators import (
    alias_checks,
    calendar,
    feed_checks,
    patterns,
    published_checks,
    run_times,
)
from tripweave.operators.calls import Calls
from tripweave.operators.losses import compute_timetable_losses
from tripweave.operators.published import parse_published_entries
from tripweave.operators.timetables import BUS, RAIL, get_expected_timetables
from tripweave.plans.steps import (
    DEFAULT_DATE,
    extracted_entries,
    select_timetable_trips,
    resolve_output_dir,
    select_timetable_trips_for_date,
    get_viewer_entries,
)
from tripweave.sources.tables import open_tables
from tripweave.sources.versions import publish


def ingest_stop_times(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate raw stop times into a typed table, and quarantine invalid rows with a rejection reason.

    Both are written in a single pass as the Parquet partitions ``outcome=accepted`` and ``outcome=quarantine``
    of one version, so a rerun replaces them together. Returns the rows of both partitions.
    """
    tables = open_tables(spark, data_dir)
    calls = feed_checks.validate_stop_times(
        tables.stop_times, tables.trips, tables.stops
    )
    outcome = when(col("status") == feed_checks.STATUS_OK, "accepted").otherwise(
        "quarantine"
    )
    with publish(spark, resolve_output_dir(spark, output_dir)) as version:
        calls.withColumn("outcome", outcome).write.partitionBy("outcome").parquet(
            version.folder
        )
    return (
        spark.read.schema(calls.schema).parquet(version.folder).select(*calls.columns)
    )


def feed_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the feed's null, duplicate, conflicting and unused keys, and its dangling foreign keys."""
    feed = open_tables(spark, data_dir, all_columns=True)
    return feed_checks.find_integrity_problems(
        feed.stop_times, feed.trips, feed.calendar_dates, feed.stops, feed.routes
    )


def trip_time_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips whose stop order or times would produce incorrect positions and diagram paths."""
    return feed_checks.trip_time_faults(open_tables(spark, data_dir).stop_times)


def run_time_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hops whose run time is an outlier for their stop pair."""
    return run_times.run_time_outliers(
        run_times.build_stop_hops(Calls.of(open_tables(spark, data_dir).stop_times))
    )


def duplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips duplicated under different trip ids, which would be drawn and counted twice."""
    tables = open_tables(spark, data_dir)
    return patterns.duplicate_trips(
        Calls.of(tables.stop_times), tables.trips, tables.calendar_dates
    )


def calendar_removal_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips that extraction includes even though their service was removed for that date."""
    tables = open_tables(spark, data_dir)
    return calendar.compute_removal_impact(tables.trips, tables.calendar_dates)


def alias_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the stop aliases for errors that silently drop or misplace stops."""
    tables = open_tables(spark, data_dir)
    return alias_checks.find_alias_problems(
        tables.stop_aliases, tables.areas, tables.stops, tables.stop_times
    )


def missing_aliases(
    spark: SparkSession, data_dir: str, date: str = DEFAULT_DATE
) -> DataFrame:
    """Find platforms and roadside stops missing from an alias list, and count the calls dropped as a result."""
    tables = open_tables(spark, data_dir)
    selected_trips = select_timetable_trips_for_date(tables, tables, date)
    return alias_checks.missing_aliases(
        selected_trips, tables.stop_times, tables.stop_aliases, tables.stops
    )


def extraction_losses(
    spark: SparkSession, data_dir: str, date: str = DEFAULT_DATE
) -> DataFrame:
    """Reconcile trip and stop time counts through each timetable's extraction, and report why some cannot be shown."""
    tables = open_tables(spark, data_dir)
    expected_timetables = get_expected_timetables(tables.areas, tables.area_routes)
    candidate_trips = select_timetable_trips(tables.trips, tables.stop_times, tables)
    selected_trips = select_timetable_trips_for_date(tables, tables, date)
    return compute_timetable_losses(
        expected_timetables,
        candidate_trips,
        selected_trips,
        tables.stop_times,
        tables.stop_aliases,
        tables.areas,
    )


def timetable_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every published timetable file before a viewer loads it."""
    tables = open_tables(spark, data_dir)
    return published_checks.build_file_reports(tables.timetable_files, tables.areas)


def direction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find published trips drawn in the wrong lane because direction is inferred from the first stop only."""
    return published_checks.find_wrong_lane_entries(
        get_viewer_entries(open_tables(spark, data_dir))
    )


def edition_comparison(
    spark: SparkSession, data_dir: str, date: str = DEFAULT_DATE
) -> DataFrame:
    """Compare freshly extracted departures with the published ones for each stop."""
    tables = open_tables(spark, data_dir)
    published_entries = parse_published_entries(
        tables.timetable_files.where(col("network").isin(BUS, RAIL))
    )
    return published_checks.compare_editions(
        published_entries, extracted_entries(tables, tables, date)
    )
