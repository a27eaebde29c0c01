"""Jobs that expose intermediate extraction and rendering results, to trace which step dropped a trip or stop."""

from pyspark.sql import DataFrame, SparkSession

from tripweave.operators import axes, calendar, frames, positions, timetables
from tripweave.operators.published import PUBLISHED_KEYS
from tripweave.operators.timetables import ENTRY_KEYS
from tripweave.plans.steps import (
    DEFAULT_DATE,
    select_timetable_trips_for_date,
    get_active_trips,
    get_viewer_entries,
    get_viewer_segments,
)
from tripweave.sources.tables import open_tables


def services_on(
    spark: SparkSession, data_dir: str, date: str = DEFAULT_DATE
) -> DataFrame:
    """List the services that the calendar marks as active on the date."""
    return calendar.get_services_on_date(
        open_tables(spark, data_dir).calendar_dates, date
    )


def active_trips(
    spark: SparkSession, data_dir: str, date: str = DEFAULT_DATE
) -> DataFrame:
    """List the distinct trip, route and service combinations active on the date."""
    return (
        get_active_trips(open_tables(spark, data_dir), date)
        .select("trip_id", "route_id", "service_id")
        .distinct()
    )


def trips_on_routes(
    spark: SparkSession, data_dir: str, date: str = DEFAULT_DATE
) -> DataFrame:
    """List the date's trips on each area's selected routes, whether or not they serve an aliased stop."""
    tables = open_tables(spark, data_dir)
    route_trips = timetables.trips_on_routes(
        get_active_trips(tables, date), tables.area_routes
    )
    return route_trips.drop("network").withColumnRenamed("selection", "route_id")


def calls_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every stop time at each area's station, regardless of service date."""
    tables = open_tables(spark, data_dir)
    calls = timetables.calls_at(
        tables.stop_times, timetables.get_station_stops(tables.areas)
    )
    return calls.select(
        "area_id", "trip_id", "stop_sequence", "stop_id", "departure_time"
    )


def station_trips(
    spark: SparkSession, data_dir: str, date: str = DEFAULT_DATE
) -> DataFrame:
    """List the date's trips through each area's station, whether or not they serve an aliased stop."""
    tables = open_tables(spark, data_dir)
    trips_at_station = timetables.station_trips(
        tables.stop_times, get_active_trips(tables, date), tables.areas
    )
    return trips_at_station.select("area_id", "trip_id")


def resolve_stops(
    spark: SparkSession, data_dir: str, date: str = DEFAULT_DATE
) -> DataFrame:
    """List the source stop times of every timetable for the date, with stop names resolved from their aliases."""
    tables = open_tables(spark, data_dir)
    trip_stop_times = timetables.join_stop_times(
        tables.stop_times, select_timetable_trips_for_date(tables, tables, date)
    )
    resolved_df = timetables.resolve_stops(trip_stop_times, tables.stop_aliases)
    return resolved_df.select(
        *ENTRY_KEYS, "stop_sequence", "stop_id", "stop", "departure_time"
    )


def locate_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every published stop event with its slot on the map axis, or null if the stop is not on the axis."""
    events = timetables.stop_events(get_viewer_entries(open_tables(spark, data_dir)))
    return axes.locate_stops(events).select(
        *PUBLISHED_KEYS, "seq", "area_id", "network", "stop", "slot"
    )


def running_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the published trips running at each probe's time, with their direction, start and end times."""
    tables = open_tables(spark, data_dir)
    trip_cols = [*PUBLISHED_KEYS, "area_id", "trip_id", "direction", "start_s", "end_s"]
    trip_spans = get_viewer_segments(tables).select(*trip_cols).distinct()
    return positions.running_trips(
        trip_spans, frames.deduplicate_probes(tables.probes)
    ).select("probe_id", *trip_cols)
