"""From a feed to the timetables of study areas.

An area has one timetable per chosen bus route and one for its station. An *entry* is one trip's
record in a timetable: ``trip_id`` and its ordered ``stops``, each a name and a departure time.
All areas are extracted together, in one pass over the stop times.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    col,
    collect_list,
    exists,
    explode,
    flatten,
    floor,
    get,
    greatest,
    isnotnull,
    lit,
    map_from_entries,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from tripweave.functions.parsing import parse_integer, parse_time
from tripweave.operators.calendar import get_distinct_trips, select_trip_ids
from tripweave.operators.stops import get_stop_names
from tripweave.scaling.joins import (
    unskewed_join,
    prefilter_by_bitmap,
    lookup_array_elements,
    lookup_join,
)
from tripweave.scaling.scratch import materialize
from tripweave.scaling.sizing import is_broadcastable
from tripweave.schemas import TIMETABLE_KEYS

BUS, RAIL = "bus", "rail"
STATION = "station"

ENTRY_KEYS = (*TIMETABLE_KEYS, "trip_id")
ROUTE_ENTRY_KEYS = ("area_id", "route_id", "trip_id")
ALIAS_KEYS = ("area_id", "network", "stop_id")

# An area's aliases for one network are searched as one map if there are at most so many.
MAX_MAPPED_ALIASES = 2000

_STOPS_PER_BLOCK = 256


def with_line_type(rows: DataFrame, label: str | None) -> DataFrame:
    """Label every row with one line's ``type``; trains have none."""
    return rows.withColumn("type", lit(label).cast("string"))


def union_timetables(*timetables: DataFrame) -> DataFrame:
    """Put timetables together, repeats included; a column that one lacks is null in its rows."""
    return reduce(
        lambda merged, rows: merged.unionByName(rows, allowMissingColumns=True),
        timetables,
    )


def trips_on_routes(trips: DataFrame, area_routes: DataFrame) -> DataFrame:
    """The trips of each area's chosen routes: ``ENTRY_KEYS`` and the line's ``type``."""
    chosen = area_routes.select("area_id", "route_id", "type").distinct()
    matched = lookup_join(trips, chosen, ["route_id"], spread_by=["trip_id"])
    return get_distinct_trips(matched, *chosen.columns).select(
        "area_id",
        lit(BUS).alias("network"),
        col("route_id").alias("selection"),
        "trip_id",
        "type",
    )


def get_station_stops(areas: DataFrame) -> DataFrame:
    """One row per ``area_id`` and ``stop_id`` of its station."""
    stop_ids = array_distinct(array_compact("station_stop_ids"))
    return areas.select("area_id", explode(stop_ids).alias("stop_id"))


def calls_at(stop_times: DataFrame, area_stops: DataFrame) -> DataFrame:
    """The stop times at the given ``area_id`` and ``stop_id`` pairs, whatever their dates."""
    if not is_broadcastable(area_stops):
        stop_times = prefilter_by_bitmap(stop_times, area_stops, ["stop_id"])
    return lookup_join(stop_times, area_stops, ["stop_id"], spread_by=["trip_id"])


def station_trips(
    stop_times: DataFrame, trips: DataFrame, areas: DataFrame
) -> DataFrame:
    """Those of ``trips`` that call at each area's station, whatever their mode; like ``trips_on_routes``."""
    on_any_date = get_distinct_trips(
        calls_at(stop_times, get_station_stops(areas)), "area_id"
    )
    calling = unskewed_join(
        on_any_date, select_trip_ids(trips), ["trip_id"], "left_semi"
    )
    selected = calling.withColumns({"network": lit(RAIL), "selection": lit(STATION)})
    return with_line_type(selected.select(*ENTRY_KEYS), None)


def join_stop_times(stop_times: DataFrame, trips: DataFrame) -> DataFrame:
    """The stop times of the given trips, once for each row of ``trips`` and with its columns."""
    rows = stop_times.select("trip_id", "stop_sequence", "stop_id", "departure_time")
    return unskewed_join(rows, trips, ["trip_id"])


def deduplicate_aliases(stop_aliases: DataFrame) -> DataFrame:
    """One ``alias_id`` and ``stop`` name per ``ALIAS_KEYS``: the first listed."""
    first = F.min(struct("alias_id", "stop"))
    return stop_aliases.groupBy(*ALIAS_KEYS).agg(
        first["alias_id"].alias("alias_id"), first["stop"].alias("stop")
    )


def resolve_stops(stop_times: DataFrame, stop_aliases: DataFrame) -> DataFrame:
    """Name each row's ``stop`` as its area and network do, and drop rows at unlisted stops.

    Each road side, platform and operator has its own id for a stop; aliases make them one.
    """
    names = deduplicate_aliases(stop_aliases).drop("alias_id")
    return lookup_join(stop_times, names, ALIAS_KEYS, spread_by=["trip_id"])


def nest_timetable(
    stop_times: DataFrame,
    keys: Sequence[str],
    *constants: str,
    only: Column | None = None,
    **totals: Column
) -> DataFrame:
    """Gather named stop times into one entry per key; times stay as the feed wrote them.

    Stops are ordered by sequence as a number, malformed ones first, then by time text and stop id.
    ``constants`` are further columns to keep, which must not vary within an entry. With ``only``, just the rows
    that meet it become stops, while the ``totals`` are still taken over all.
    """
    stop = struct(
        parse_integer("stop_sequence").alias("seq"), "departure_time", "stop_id", "stop"
    )

    def published(row: Column) -> Column:
        return struct(row["stop"].alias("stop"), row["departure_time"].alias("time"))

    stops = transform(
        sort_array(collect_list(stop if only is None else when(only, stop))), published
    )
    columns = {**{name: F.first(name) for name in constants}, "stops": stops, **totals}
    return stop_times.groupBy(*keys).agg(
        *(value.alias(name) for name, value in columns.items())
    )


def _to_parallel_arrays(entries: DataFrame) -> DataFrame:
    """Replace ``stops`` by the arrays ``stop_ids`` and ``times``, which take less room in a shuffle."""
    return entries.withColumns(
        {"stop_ids": col("stops.stop"), "times": col("stops.time")}
    ).drop("stops")


def _zip_stop_structs(names: Column | str) -> Column:
    return zip_with(
        names,
        "times",
        lambda name, time: struct(name.alias("stop"), time.alias("time")),
    )


def build_aliased_trips(
    selected: DataFrame, stop_times: DataFrame, aliases: DataFrame
) -> DataFrame:
    """The selected trips that have stop times, with all of these in order as ``stops``.

    ``aliases`` has one row per ``ALIAS_KEYS``. A ``stop`` is a struct of its other columns, or null without an alias.
    Where they are too many to broadcast, whole trips are taken to a map of their area's aliases. That spares the stop
    times a shuffle by stop and another back by trip, unless some area has too many aliases for one row.
    """
    *listing, key = ALIAS_KEYS
    keys = ["trip_id", *TIMETABLE_KEYS]
    rows = join_stop_times(stop_times, selected)
    few = is_broadcastable(aliases)
    aliases = aliases.select(
        *ALIAS_KEYS, struct(*aliases.drop(*ALIAS_KEYS).columns).alias("stop")
    )
    if (
        few
        or not aliases.groupBy(*listing)
        .count()
        .where(col("count") > MAX_MAPPED_ALIASES)
        .isEmpty()
    ):
        return nest_timetable(
            lookup_join(rows, aliases, ALIAS_KEYS, "left", spread_by=["trip_id"]),
            keys,
            "type",
        )
    by_id = map_from_entries(collect_list(struct(key, "stop"))).alias("aliases")
    maps = aliases.dropna(subset=key).groupBy(*listing).agg(by_id)
    trips = nest_timetable(rows.withColumn("stop", col(key)), keys, "type")
    stops = _zip_stop_structs(
        transform("stop_ids", lambda stop_id: try_element_at("aliases", stop_id))
    )
    return lookup_join(_to_parallel_arrays(trips), maps, listing, "left").select(
        *keys, "type", stops.alias("stops")
    )


def named_stops() -> Column:
    """Those ``stops`` of :func:`aliased_trips` that have an alias, under its name."""
    aliased = F.filter("stops", lambda call: call["stop"].isNotNull())
    return transform(
        aliased,
        lambda call: struct(
            call["stop"]["stop"].alias("stop"), call["time"].alias("time")
        ),
    )


def build_area_timetables(
    selected: DataFrame, stop_times: DataFrame, stop_aliases: DataFrame
) -> DataFrame:
    """The entries of selected trips; a trip that calls at none of its area's stops has none.

    The selection is stored first to learn its size. If it is small, as it is for a few areas of a
    national feed, the stop times are filtered where they are read and never shuffled as a whole. Otherwise
    the rows at stops without any alias are dropped before the shuffle. ``stop_times`` may be a stream.
    """
    selected = materialize(selected)
    if not is_broadcastable(selected):
        stop_times = prefilter_by_bitmap(stop_times, stop_aliases, ["stop_id"])
    names = deduplicate_aliases(stop_aliases).drop("alias_id")
    if stop_times.isStreaming or is_broadcastable(names):
        rows = join_stop_times(stop_times, selected)
        return nest_timetable(
            resolve_stops(rows, stop_aliases), ["trip_id", *TIMETABLE_KEYS], "type"
        )
    # A generator drops the empty trips, because a filter would name their stops a second time.
    trips = build_aliased_trips(selected, stop_times, names)
    return trips.withColumn(
        "stops", explode(F.filter(array(named_stops()), lambda stops: size(stops) > 0))
    )


def route_timetable(
    trips: DataFrame,
    stop_times: DataFrame,
    area_routes: DataFrame,
    stop_aliases: DataFrame,
) -> DataFrame:
    """The entries of those ``trips`` that are on an area's chosen routes, at its named bus stops."""
    entries = build_area_timetables(
        trips_on_routes(trips, area_routes), stop_times, stop_aliases
    )
    return entries.withColumnRenamed("selection", "route_id").select(
        *ROUTE_ENTRY_KEYS, "type", "stops"
    )


def build_station_timetable(
    trips: DataFrame, stop_times: DataFrame, areas: DataFrame, stop_aliases: DataFrame
) -> DataFrame:
    """The entries of those ``trips`` that call at an area's station, with all their named rail stops."""
    entries = build_area_timetables(
        station_trips(stop_times, trips, areas), stop_times, stop_aliases
    )
    return entries.select("area_id", "trip_id", "stops")


def get_expected_timetables(areas: DataFrame, area_routes: DataFrame) -> DataFrame:
    """The ``TIMETABLE_KEYS`` and ``type`` of every timetable that the areas ask for, with or without trips."""
    routes = area_routes.select("area_id", lit(BUS), "route_id", "type").distinct()
    return routes.union(
        areas.select("area_id", lit(RAIL), lit(STATION), lit(None))
    ).toDF(*TIMETABLE_KEYS, "type")


def compute_timetable_sizes(files: DataFrame) -> DataFrame:
    """Count the ``entries`` and ``stop_events`` in files that each hold an array, by the files' other columns."""
    return files.groupBy(*files.drop("entries").columns).agg(
        F.sum(size("entries")).alias("entries"),
        F.sum(size(flatten("entries.stops"))).alias("stop_events"),
    )


def network_timetable(
    trips: DataFrame, stop_times: DataFrame, stops: DataFrame
) -> DataFrame:
    """The entries of ``trips`` on every route, under the stop names of the feed itself.

    Stop times are shuffled only by trip, and names are looked up once per sequence of stops.
    """
    rows = join_stop_times(
        stop_times, get_distinct_trips(trips, "route_id")
    ).withColumn("stop", col("stop_id"))
    entries = _to_parallel_arrays(nest_timetable(rows, ["trip_id", "route_id"]))
    named = lookup_array_elements(
        entries, "stop_ids", get_stop_names(stops), "names"
    ).where(exists("names", isnotnull))
    known = F.filter(_zip_stop_structs("names"), lambda call: call["stop"].isNotNull())
    return named.select("route_id", "trip_id", known.alias("stops"))


def drop_empty_trips(entries: DataFrame) -> DataFrame:
    """The entries that have at least one stop."""
    return entries.where(size("stops") > 0)


def stop_events(entries: DataFrame) -> DataFrame:
    """One row per stop of an entry: its 1-based ``seq``, ``stop`` and ``time``."""
    stops = entries.select("*", posexplode("stops").alias("_index", "_stop"))
    events = stops.select(
        "*", (col("_index") + 1).alias("seq"), "_stop.stop", "_stop.time"
    )
    return events.drop("stops", "_index", "_stop")


def with_service_seconds(events: DataFrame, column: str = "time") -> DataFrame:
    """Add ``time_s``, unwrapped seconds of the service day; null where the time is not valid."""
    return events.withColumn("time_s", parse_time(column))


def get_timed_events(entries: DataFrame) -> DataFrame:
    """The stop events that have a valid time, with their ``time_s``."""
    return with_service_seconds(stop_events(entries)).where(col("time_s").isNotNull())


def timed_stops() -> Column:
    """Those of an entry's ``stops`` that have a valid time, each as its ``seq``, ``stop`` and ``time_s``."""

    def numbered(stop: Column, index: Column) -> Column:
        return struct(
            (index + 1).alias("seq"),
            stop["stop"].alias("stop"),
            parse_time(stop["time"]).alias("time_s"),
        )

    return F.filter(
        transform("stops", numbered), lambda stop: stop["time_s"].isNotNull()
    )


def explode_with_stop_index(entries: DataFrame, stops: Column) -> DataFrame:
    """One row per element of ``stops``, with its fields, its 0-based ``index`` and the whole array as ``stops``.

    An entry's stops are already in order in one row, so looking at a neighbour needs no window.
    """
    rows = entries.withColumn("stops", stops).select(
        "*", posexplode_outer("stops").alias("index", "_stop")
    )
    return rows.where(col("index").isNotNull()).select("*", "_stop.*").drop("_stop")


def build_entry_segments(entries: DataFrame, stops: Column) -> DataFrame:
    """Pair each of an entry's timed ``stops`` with the next, without a shuffle.

    A segment runs from ``stop`` at ``from_s`` to ``to_stop`` at ``to_s``, and has its entry's ``first_stop``,
    ``start_s`` and ``end_s``. ``lo_s`` is the latest time reached so far: a vehicle is on the segment from
    ``lo_s`` until ``to_s``, which puts it on one segment at most even if times go back.
    """
    # The latest time of each block of stops, so that a long entry is not searched anew for every stop.
    blocks = sequence(lit(1), greatest(size("_times"), lit(1)), lit(_STOPS_PER_BLOCK))
    peaks = transform(
        blocks, lambda first: array_max(F.slice("_times", first, _STOPS_PER_BLOCK))
    )
    timed = (
        entries.withColumn("stops", stops)
        .withColumn("_times", col("stops.time_s"))
        .withColumn("_peaks", peaks)
    )

    index = col("index")
    within = index % _STOPS_PER_BLOCK
    whole_blocks = F.slice("_peaks", 1, floor(index / _STOPS_PER_BLOCK).cast("int"))
    columns = {
        "to_stop": get("stops", index + 1)["stop"],
        "to_s": get("_times", index + 1),
        "lo_s": greatest(
            array_max(whole_blocks),
            array_max(F.slice("_times", index - within + 1, within + 1)),
        ),
        "first_stop": get("stops", 0)["stop"],
        "start_s": get("_times", 0),
        "end_s": get("_times", size("_times") - 1),
    }
    segments = (
        explode_with_stop_index(timed, col("stops"))
        .where(index < size("_times") - 1)
        .withColumns(columns)
    )
    return segments.withColumnRenamed("time_s", "from_s").drop(
        "stops", "index", "_times", "_peaks"
    )
