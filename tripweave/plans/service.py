"""Jobs that measure service levels, regularity and fleet requirements."""

from pyspark.sql import DataFrame, SparkSession

from tripweave.operators import (
    corrections,
    departures,
    fleet,
    overtaking,
    patterns,
    positions,
    run_times,
    service_totals,
    timetables,
)
from tripweave.operators.axes import with_area_settings
from tripweave.operators.calendar import get_distinct_trips
from tripweave.operators.calls import Calls
from tripweave.plans.steps import (
    DEFAULT_DATE,
    get_active_calls,
    get_active_route_trips,
    get_active_trips,
)
from tripweave.scaling.scratch import materialize
from tripweave.scaling.sizing import has_large_groups
from tripweave.sources.tables import open_tables


def running_trip_counts(
    spark: SparkSession, data_dir: str, date: str = DEFAULT_DATE
) -> DataFrame:
    """Count each route's running trips at ten-minute intervals over the service day."""
    tables = open_tables(spark, data_dir)
    return positions.running_trip_counts(
        get_active_calls(tables, date), get_active_route_trips(tables, date)
    )


def service_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trip runs, calls and vehicle time by date, operator and mode, with subtotals."""
    tables = open_tables(spark, data_dir)
    calendars = service_totals.build_route_calendars(
        tables.trips, tables.calendar_dates
    )
    return service_totals.service_rollup(
        Calls.of(tables.stop_times), calendars, tables.routes
    )


def busiest_stops(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Rank each operator's busiest stops over the whole feed period."""
    tables = open_tables(spark, data_dir)
    calendars = service_totals.build_route_calendars(
        tables.trips, tables.calendar_dates
    )
    return service_totals.find_busiest_stops(
        Calls.of(tables.stop_times), calendars, tables.routes, count
    )


def peak_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent trips per operator and date."""
    tables = open_tables(spark, data_dir)
    calendars = service_totals.build_route_calendars(
        tables.trips, tables.calendar_dates
    )
    return service_totals.peak_vehicles(
        Calls.of(tables.stop_times), calendars, tables.routes
    )


def stop_headways(
    spark: SparkSession, data_dir: str, date: str = DEFAULT_DATE
) -> DataFrame:
    """Summarise the service span, headways and expected wait time per route and stop."""
    tables = open_tables(spark, data_dir)
    return departures.stop_headways(
        get_active_calls(tables, date), get_active_route_trips(tables, date)
    )


def approx_headway_quantiles(
    spark: SparkSession, data_dir: str, date: str = DEFAULT_DATE
) -> DataFrame:
    """Compute approximate feed-wide headway quantiles for each hour."""
    tables = open_tables(spark, data_dir)
    return departures.compute_headway_quantiles(
        Calls.of(tables.stop_times), get_active_route_trips(tables, date)
    )


def corridor_headways(
    spark: SparkSession, data_dir: str, date: str = DEFAULT_DATE
) -> DataFrame:
    """Measure the combined hourly frequency and bunching of the bus routes on each area's corridor."""
    tables = open_tables(spark, data_dir)
    bus_trips = timetables.trips_on_routes(
        get_active_trips(tables, date), tables.area_routes
    )
    entries = timetables.build_area_timetables(
        bus_trips, tables.stop_times, tables.stop_aliases
    )
    segments = positions.build_axis_segments(
        with_area_settings(entries, tables.areas, spread_by="trip_id"),
        timetables.ENTRY_KEYS,
    )
    return departures.corridor_headways(segments)


def frequency_runs(
    spark: SparkSession, data_dir: str, date: str = DEFAULT_DATE
) -> DataFrame:
    """Group the date's departures into constant-headway runs ('every n minutes') for printed timetables."""
    tables = open_tables(spark, data_dir)
    return departures.frequency_runs(
        get_active_calls(tables, date), get_active_route_trips(tables, date)
    )


def segment_run_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scheduled run time statistics for each pair of consecutive stops."""
    return run_times.compute_run_time_stats(
        run_times.build_stop_hops(Calls.of(open_tables(spark, data_dir).stop_times))
    )


def segment_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each route's speed between consecutive stops, to identify slow segments and implausible speeds."""
    tables = open_tables(spark, data_dir)
    route_trips = get_distinct_trips(tables.trips, "route_id")
    return run_times.segment_speeds(
        Calls.of(tables.stop_times), route_trips, tables.routes, tables.stops
    )


def overtakings(
    spark: SparkSession, data_dir: str, date: str = DEFAULT_DATE
) -> DataFrame:
    """Find trips that are overtaken by a later departure between the same two stops."""
    return overtaking.find_overtaken_hops(
        run_times.build_stop_hops(get_active_calls(open_tables(spark, data_dir), date))
    )


def stopping_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each route's trips by stopping pattern, to distinguish the main pattern from short-turn and express ones."""
    tables = open_tables(spark, data_dir)
    return patterns.stopping_patterns(
        Calls.of(tables.stop_times),
        get_distinct_trips(tables.trips, "route_id"),
        split_routes=has_large_groups(tables.trips, ["route_id"]),
    )


def block_layovers(
    spark: SparkSession, data_dir: str, date: str = DEFAULT_DATE
) -> DataFrame:
    """Compute layovers between consecutive trips in each vehicle block, flagging overlaps and terminal mismatches."""
    tables = open_tables(spark, data_dir)
    spans = (
        get_active_calls(tables, date)
        .spans()
        .join(get_distinct_trips(get_active_trips(tables, date), "block_id"), "trip_id")
    )
    has_large_blocks = has_large_groups(
        tables.trips.dropna(subset=["block_id"]), ["block_id"]
    )
    return fleet.block_layovers(
        fleet.with_terminal_places(spans, tables.stops), split=has_large_blocks
    )


def knock_on_delays(
    spark: SparkSession, data_dir: str, date: str = DEFAULT_DATE
) -> DataFrame:
    """Propagate delays through each vehicle block, before and after corrections, and identify their root cause."""
    tables = open_tables(spark, data_dir)
    spans = materialize(get_active_calls(tables, date).spans())
    latest_updates = materialize(
        corrections.get_latest_updates(tables.stop_time_updates)
    )
    corrected_spans = corrections.apply_span_updates(
        spans, tables.stop_times, latest_updates
    )
    return fleet.knock_on_delays(
        spans,
        corrected_spans,
        get_distinct_trips(get_active_trips(tables, date), "block_id"),
    )


def minimum_fleet(
    spark: SparkSession,
    data_dir: str,
    date: str = DEFAULT_DATE,
    turnaround_s: int = fleet.TURNAROUND_S,
) -> DataFrame:
    """Compute the minimum number of vehicles needed to run each route's trips on the date."""
    tables = open_tables(spark, data_dir)
    spans = (
        get_active_calls(tables, date)
        .spans()
        .join(get_active_route_trips(tables, date), "trip_id")
    )
    return fleet.minimum_fleet(
        fleet.with_terminal_places(spans, tables.stops), turnaround_s
    )
