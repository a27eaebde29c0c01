"""Streaming jobs that process all available input and then stop.

Each job reads one table as a stream of Parquet files. When rerun with the same ``output_dir``, it
processes only the files that have arrived since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, lit

from tripweave.functions.clock import HOUR_S
from tripweave.operators.published import PUBLISHED_KEYS
from tripweave.plans.steps import (
    DEFAULT_DATE,
    resolve_output_dir,
    get_active_trips,
    get_viewer_segments,
)
from tripweave.sources.tables import open_tables, stream_table
from tripweave.streaming import feed, uploads, viewers


def stream_vehicle_positions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lateness_s: int | None = None,
) -> DataFrame:
    """Compute the positions of running vehicles for each probe in the stream.

    Setting ``lateness_s`` bounds the state and quarantines probes that arrive more than that many seconds late.
    """
    probes = stream_table(spark, data_dir, "probes")
    segments = get_viewer_segments(open_tables(spark, data_dir))
    return viewers.maintain_probe_positions(
        probes, segments, resolve_output_dir(spark, output_dir), lateness_s
    ).catch_up()


def stream_trip_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the trips that start or stop running between consecutive frames of each viewer session."""
    probes = stream_table(spark, data_dir, "probes")
    segments = get_viewer_segments(open_tables(spark, data_dir))
    return viewers.maintain_session_trip_changes(
        probes, segments, resolve_output_dir(spark, output_dir)
    ).catch_up()


def stream_live_trip_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lateness_s: int = 7 * HOUR_S,
    idle_s: int = viewers.SESSION_IDLE_TIMEOUT_S,
) -> DataFrame:
    """Report the trips that start or stop running between frames, using bounded state.

    A session resets after more than ``idle_s`` of inactivity. Probes more than ``lateness_s`` late are quarantined.
    """
    probes = stream_table(spark, data_dir, "probes")
    segments = get_viewer_segments(open_tables(spark, data_dir))
    target_dir = resolve_output_dir(spark, output_dir)
    return viewers.maintain_session_trip_changes(
        probes, segments, target_dir, lateness_s, idle_s
    ).catch_up()


def stream_probe_demand(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track viewer requests by area and hour, to decide which frames to precompute."""
    probes = stream_table(spark, data_dir, "probes")
    return viewers.maintain_probe_demand(
        probes, resolve_output_dir(spark, output_dir)
    ).catch_up()


def stream_route_timetable(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    date: str = DEFAULT_DATE,
) -> DataFrame:
    """Incrementally update the selected routes' timetables as stop times arrive."""
    tables = open_tables(spark, data_dir)
    stop_times = stream_table(spark, data_dir, "stop_times")
    return feed.maintain_route_timetable(
        stop_times,
        get_active_trips(tables, date),
        tables.area_routes,
        tables.stop_aliases,
        resolve_output_dir(spark, output_dir),
    ).catch_up()


def stream_stop_frequency(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    date: str = DEFAULT_DATE,
) -> DataFrame:
    """Incrementally update each stop's trip count per ten-minute window as stop times arrive."""
    trips = get_active_trips(open_tables(spark, data_dir), date)
    stop_times = stream_table(spark, data_dir, "stop_times")
    return feed.maintain_stop_frequencies(
        stop_times, trips, resolve_output_dir(spark, output_dir)
    ).catch_up()


def stream_stop_time_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build each stop call's version history, with validity intervals, from a stream of stop time updates."""
    updates = stream_table(spark, data_dir, "stop_time_updates")
    return feed.maintain_call_history(
        updates, resolve_output_dir(spark, output_dir)
    ).catch_up()


def stream_timetable_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Keep the latest parseable timetable for each area and line, and quarantine malformed uploads."""
    files = stream_table(spark, data_dir, "timetable_files")
    entries = uploads.maintain_current_timetables(
        files, resolve_output_dir(spark, output_dir)
    ).catch_up()
    stop_event_count = coalesce(array_size("stops"), lit(0)).alias("stop_events")
    return entries.select(
        *PUBLISHED_KEYS, *uploads.LINE_KEYS, "trip_id", stop_event_count
    )
