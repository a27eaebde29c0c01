"""Jobs for trip schedules, stop calls and service calendars."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tripweave.operators import calendar, departures, stop_times
from tripweave.operators.calls import Calls
from tripweave.plans.steps import DEFAULT_DATE, get_active_calls
from tripweave.sources.tables import open_tables


def trip_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each trip's departures in order, with service seconds and formatted clock times."""
    return stop_times.get_trip_departures(open_tables(spark, data_dir).stop_times)


def fill_missing_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate missing departure times so that every stop can be drawn."""
    return stop_times.fill_missing_times(open_tables(spark, data_dir).stop_times)


def trip_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's origin, destination, start and end times, duration and call count."""
    spans = Calls.of(open_tables(spark, data_dir).stop_times).spans(counted=True)
    duration_s = (col("end_s") - col("start_s")).alias("duration_s")
    return spans.select(
        "trip_id", "origin", "destination", "start_s", "end_s", duration_s, "calls"
    )


def trip_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair consecutive calls into segments, with the time interval in which the vehicle occupies each one."""
    hops = Calls.of(open_tables(spark, data_dir).stop_times).hops(stop="stop_id")
    is_occupied = (col("lo_s") < col("to_s")).alias("occupied")
    return hops.select(
        "trip_id",
        "segment_no",
        "from_stop",
        "to_stop",
        "from_s",
        "to_s",
        "lo_s",
        is_occupied,
    )


def trip_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the calendar into the trips that run on each service date."""
    tables = open_tables(spark, data_dir)
    return calendar.get_trip_dates(tables.trips, tables.calendar_dates)


def weekly_calendars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compress each service's dates into a weekly pattern with exceptions, and identify equivalent services."""
    return calendar.infer_weekly_patterns(open_tables(spark, data_dir).calendar_dates)


def service_day_diff(
    spark: SparkSession, data_dir: str, days_apart: int = 7
) -> DataFrame:
    """Compare each route's trips on each date with those ``days_apart`` days earlier."""
    tables = open_tables(spark, data_dir)
    return calendar.compare_service_dates(
        tables.trips, tables.calendar_dates, days_apart
    )


def departure_boards(
    spark: SparkSession, data_dir: str, date: str = DEFAULT_DATE
) -> DataFrame:
    """Build each station's departure board for the date, combining all its platforms."""
    tables = open_tables(spark, data_dir)
    return departures.departure_boards(get_active_calls(tables, date), tables.stops)


def calendar_day_departures(
    spark: SparkSession, data_dir: str, date: str = DEFAULT_DATE
) -> DataFrame:
    """List all calls on a calendar day, including those of overnight trips from earlier service dates."""
    tables = open_tables(spark, data_dir)
    return departures.get_calls_on_calendar_day(
        Calls.of(tables.stop_times), tables.trips, tables.calendar_dates, date
    )
