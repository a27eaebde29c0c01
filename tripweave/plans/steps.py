"""Pipeline steps shared by multiple jobs."""

from pyspark.sql import DataFrame, SparkSession

from tripweave.functions.parsing import parse_service_date
from tripweave.operators.axes import with_area_settings
from tripweave.operators.calendar import (
    filter_active_trips,
    get_distinct_trips,
    get_services_on_date,
)
from tripweave.operators.calls import Calls
from tripweave.operators.positions import build_axis_segments
from tripweave.operators.published import PUBLISHED_KEYS, get_drawable_entries
from tripweave.operators.timetables import (
    build_area_timetables,
    get_expected_timetables,
    union_timetables,
    station_trips,
    trips_on_routes,
)
from tripweave.scaling.scratch import create_scratch_dir
from tripweave.sources.tables import Tables
from tripweave.sources.timetable_json import read_timetable_lines, write_timetable_lines
from tripweave.sources.timetable_site import publish_site

# Default service date for all jobs.
DEFAULT_DATE = "20161201"


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, or a new scratch directory if it is not set."""
    return output_dir or create_scratch_dir(spark)


def write_and_read_json_lines(
    df: DataFrame, output_dir: str | None, *key_cols: str, sharded: bool = True
) -> DataFrame:
    """Write ``df`` as JSON Lines for lookup by ``key_cols``, then read it back."""
    target_dir = resolve_output_dir(df.sparkSession, output_dir)
    write_timetable_lines(df, target_dir, key_cols, sharded=sharded)
    return read_timetable_lines(df.sparkSession, target_dir)


def get_active_trips(tables: Tables, date: str) -> DataFrame:
    """Return the rows of ``trips`` that are active on the service date."""
    return filter_active_trips(
        tables.trips, get_services_on_date(tables.calendar_dates, date)
    )


def get_active_route_trips(tables: Tables, date: str) -> DataFrame:
    """Return the distinct ``route_id`` and ``trip_id`` pairs active on the service date."""
    return get_distinct_trips(get_active_trips(tables, date), "route_id")


def get_active_calls(tables: Tables, date: str) -> Calls:
    """Return the stop calls of the trips active on the service date."""
    return Calls.of(tables.stop_times).on(get_active_trips(tables, date))


def select_timetable_trips(
    trips: DataFrame, stop_times: DataFrame, settings: Tables
) -> DataFrame:
    """Select the trips that belong in each area's bus and rail timetables."""
    bus_trips = trips_on_routes(trips, settings.area_routes)
    return union_timetables(bus_trips, station_trips(stop_times, trips, settings.areas))


def select_timetable_trips_for_date(
    feed: Tables, settings: Tables, date: str
) -> DataFrame:
    """Apply :func:`select_timetable_trips` to the trips active on the service date."""
    return select_timetable_trips(
        get_active_trips(feed, date), feed.stop_times, settings
    )


def extracted_entries(feed: Tables, settings: Tables, date: str) -> DataFrame:
    """Extract the service date's bus and rail timetable entries for the areas configured in ``settings``."""
    return build_area_timetables(
        select_timetable_trips_for_date(feed, settings, date),
        feed.stop_times,
        settings.stop_aliases,
    )


def get_area_entries(tables: Tables, date: str) -> DataFrame:
    """Return the extracted entries of known areas, joined with their area settings."""
    return with_area_settings(
        extracted_entries(tables, tables, date), tables.areas, spread_by="trip_id"
    )


def publish_timetables_for_date(tables: Tables, site_dir: str, date: str) -> None:
    """Publish the service date's timetables to the viewer's site directory."""
    expected_timetables = get_expected_timetables(tables.areas, tables.area_routes)
    publish_site(
        extracted_entries(tables, tables, date),
        expected_timetables,
        site_dir,
        parse_service_date(date),
    )


def get_viewer_entries(tables: Tables) -> DataFrame:
    """Return the published entries of known areas, joined with their area settings."""
    return get_drawable_entries(tables.timetable_files, tables.areas)


def get_viewer_segments(tables: Tables) -> DataFrame:
    """Return the segments of all published entries along their map axis."""
    return build_axis_segments(get_viewer_entries(tables), PUBLISHED_KEYS)
