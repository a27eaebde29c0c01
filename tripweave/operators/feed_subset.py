"""Extract the subset of a national feed used by the study areas."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode

from tripweave.operators.calendar import select_trip_ids
from tripweave.operators.timetables import get_station_stops
from tripweave.scaling.joins import (
    unskewed_join,
    prefiltered_semi_join,
    prefilter_by_bitmap,
    lookup_join,
)
from tripweave.scaling.scratch import materialize
from tripweave.sources.tables import Tables


def _filter_referenced(
    df: DataFrame, referencing_df: DataFrame, key: str, *spread_by: str
) -> DataFrame:
    matched = lookup_join(
        df,
        referencing_df.select(key).distinct(),
        [key],
        "left_semi",
        spread_by=spread_by,
    )
    return matched.select(*df.columns)


def extract_area_feed(
    feed: Tables, areas: DataFrame, area_routes: DataFrame
) -> dict[str, DataFrame]:
    """Return the feed's tables by name, filtered to trips of the selected routes and stations and rows they reference.

    Trips retain all their stop times and service dates. Rows are unchanged, and duplicates are preserved.
    """
    route_trips = _filter_referenced(feed.trips, area_routes, "route_id", "trip_id")
    stations = get_station_stops(areas)
    station_calls = _filter_referenced(
        prefilter_by_bitmap(feed.stop_times, stations, ["stop_id"]),
        stations,
        "stop_id",
        "trip_id",
    )
    candidate_ids = (
        select_trip_ids(route_trips).union(select_trip_ids(station_calls)).distinct()
    )
    trip_ids = materialize(
        unskewed_join(
            candidate_ids, select_trip_ids(feed.trips), ["trip_id"], "left_semi"
        )
    )
    trips, stop_times = (
        prefiltered_semi_join(df, trip_ids, ["trip_id"])
        for df in (feed.trips, feed.stop_times)
    )
    served_stops = _filter_referenced(feed.stops, stop_times, "stop_id")
    stop_and_parent_ids = served_stops.select(
        explode(array("stop_id", "parent_station")).alias("stop_id")
    )
    return {
        "trips": trips,
        "stop_times": stop_times,
        "calendar_dates": _filter_referenced(feed.calendar_dates, trips, "service_id"),
        "routes": _filter_referenced(feed.routes, trips, "route_id"),
        "stops": _filter_referenced(feed.stops, stop_and_parent_ids, "stop_id"),
    }
