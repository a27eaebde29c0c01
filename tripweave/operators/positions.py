"""Compute scheduled vehicle positions at given times.

A trip is running strictly between its first and last timed stop. Its position is linearly interpolated
between the first stop with a later time and the stop before that one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrays_zip,
    coalesce,
    col,
    count,
    equal_null,
    explode,
    get,
    size,
    struct,
    transform,
    when,
)

from tripweave.functions.clock import TEN_MINUTE_GRID, TimeGrid, clock_label
from tripweave.functions.scales import interpolate, scale_slot, get_axis_index
from tripweave.operators.axes import MAP_EXTENT, by_network, with_segment_slots
from tripweave.operators.calls import Calls
from tripweave.operators.stops import stop_locations
from tripweave.operators.timetables import build_entry_segments, timed_stops
from tripweave.scaling.intervals import interval_join
from tripweave.scaling.joins import lookup_array_elements
from tripweave.scaling.sizing import is_broadcastable

# Direction labels for trips that start at their network's origin, and for all other trips.
BUS_FROM_HUB, BUS_OTHER = "E", "W"
RAIL_FROM_ORIGIN, RAIL_OTHER = "S", "N"

# Offset of each direction's lane from its axis on the map, in pixels.
LANE_OFFSET = 6.0


def starts_at_origin(stop: Column | str) -> Column:
    """Check whether a stop is the origin that determines direction: the hub for buses, the rail origin for trains."""
    return equal_null(stop, by_network(col("hub"), col("rail_origin")))


def with_direction(trips: DataFrame, from_origin: Column) -> DataFrame:
    """Add ``direction``, based only on whether the trip's first stop is the origin."""
    direction = when(from_origin, by_network(BUS_FROM_HUB, RAIL_FROM_ORIGIN))
    return trips.withColumn(
        "direction", direction.otherwise(by_network(BUS_OTHER, RAIL_OTHER))
    )


def build_axis_segments(entries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Split entries into segments with map axis slots, keeping ``keys``. Entries must include their area settings."""
    segments = with_segment_slots(build_entry_segments(entries, timed_stops()))
    key_columns = dict.fromkeys([*keys, "area_id", "network", "type", "trip_id"])
    return with_direction(segments, starts_at_origin("first_stop")).select(
        *key_columns,
        "direction",
        "stop",
        "start_s",
        "end_s",
        "lo_s",
        "from_s",
        "to_s",
        "from_slot",
        "to_slot",
    )


def filter_running_at(spans: DataFrame, probe_time: Column) -> DataFrame:
    """Keep rows whose trip is running at ``probe_time``, strictly between ``start_s`` and ``end_s``."""
    return spans.where((col("start_s") < probe_time) & (probe_time < col("end_s")))


def running_trips(
    spans: DataFrame, probes: DataFrame, on: Sequence[str] = ("area_id",)
) -> DataFrame:
    """Join each probe to the trips in its area that are running at ``probe_s``."""
    probe_time = col("probe_s")
    return filter_running_at(
        interval_join(probes, spans, on, probe_time, col("start_s"), col("end_s")),
        probe_time,
    )


def join_active_segments(
    segments: DataFrame, probes: DataFrame, on: Sequence[str] = ("area_id",)
) -> DataFrame:
    """Join each probe to the single segment that each running trip in its area is on at ``probe_s``."""
    probe_time = col("probe_s")
    return filter_running_at(
        interval_join(probes, segments, on, probe_time, col("lo_s"), col("to_s")),
        probe_time,
    )


def explode_segments_on_grid(
    segments: DataFrame, grid: TimeGrid = TEN_MINUTE_GRID
) -> DataFrame:
    """Explode segments into one row per grid time, like :func:`join_active_segments` but without a join."""
    grid_times = grid.marks_within(col("lo_s"), col("to_s"))
    return filter_running_at(
        segments.withColumn("probe_s", explode(grid_times)), col("probe_s")
    )


def with_position(active_segments: DataFrame) -> DataFrame:
    """Add ``pos``, the position along the axis at ``probe_s``; null if either stop is off the axis."""
    return active_segments.withColumn(
        "pos", interpolate("probe_s", "from_slot", "to_slot")
    )


def grid_positions(stops_column: str, grid: TimeGrid = TEN_MINUTE_GRID) -> Column:
    """Return a time-ordered array of ``probe_s`` and ``pos`` for each grid time at which an entry is running.

    ``stops_column`` names the column holding the entry's :func:`timed_stops`. This is the array equivalent of
    :func:`explode_segments_on_grid` followed by :func:`with_position`.
    """

    def find_next_stop(grid_time: Column) -> Column:
        is_later = transform(stops_column, lambda stop: stop["time_s"] > grid_time)
        return struct(
            grid_time.alias("probe_s"),
            (array_position(is_later, True) - 1).cast("int").alias("index"),
        )

    def build_segment(next_stop: Column) -> Column:
        endpoints = {
            "from": get(stops_column, next_stop["index"] - 1),
            "to": get(stops_column, next_stop["index"]),
        }
        times = (
            stop["time_s"].alias(f"{prefix}_s") for prefix, stop in endpoints.items()
        )
        slots = (
            get_axis_index(stop["stop"], "axis").alias(f"{prefix}_slot")
            for prefix, stop in endpoints.items()
        )
        return struct(next_stop["probe_s"].alias("probe_s"), *times, *slots)

    def interpolate_position(segment: Column) -> Column:
        pos = interpolate(
            segment["probe_s"],
            segment["from_slot"],
            segment["to_slot"],
            segment["from_s"],
            segment["to_s"],
        )
        return struct(segment["probe_s"].alias("probe_s"), pos.alias("pos"))

    start_s, end_s = (
        get(stops_column, index)["time_s"] for index in (0, size(stops_column) - 1)
    )
    grid_times = when(size(stops_column) > 1, grid.marks_within(start_s + 1, end_s))
    return coalesce(
        transform(
            transform(transform(grid_times, find_next_stop), build_segment),
            interpolate_position,
        ),
        array(),
    )


def compute_vehicle_positions(
    segments: DataFrame, probes: DataFrame, on: Sequence[str] = ("area_id",)
) -> DataFrame:
    """Return one row per probe and running vehicle, with its ``direction`` and ``pos``."""
    return with_position(join_active_segments(segments, probes, on))


def map_layout_columns() -> dict[str, Column]:
    """Return the columns that :func:`with_map_xy` requires, derived from the area settings."""
    return {
        "bus_slots": size("bus_axis"),
        "rail_slots": size("rail_axis"),
        "hub_slot": get_axis_index("hub", "rail_axis"),
    }


def with_map_xy(
    positions: DataFrame, extent: float = MAP_EXTENT, lane_offset: float = LANE_OFFSET
) -> DataFrame:
    """Add ``x`` and ``y``: trains run vertically along the left edge, and buses horizontally at the hub's height."""
    signed_offset = when(
        col("direction").isin(BUS_FROM_HUB, RAIL_OTHER), lane_offset
    ).otherwise(-lane_offset)
    axis_coord = scale_slot(
        col("pos"), by_network(col("bus_slots"), col("rail_slots")), extent
    )
    hub_y = scale_slot(col("hub_slot"), col("rail_slots"), extent)
    return positions.withColumns(
        {
            "x": by_network(axis_coord, signed_offset),
            "y": by_network(hub_y + signed_offset, axis_coord),
        }
    )


def _build_located_hops(calls: Calls, locations: DataFrame) -> DataFrame:
    """Build the hops between calls that have a location.

    If ``locations`` is too large to broadcast and trips are not split, it is looked up once per stop sequence.
    """
    if calls.split or is_broadcastable(locations):
        return calls.with_stop_facts(locations).hops(
            stop="stop_id", location="location"
        )

    def to_timed_stop(call: Column) -> Column:
        stop = struct(call["stop_ids"].alias("id"), call["locations"].alias("location"))
        return struct(stop.alias("stop"), call["times"].alias("time_s"))

    trips = (
        calls.lists()
        .select("trip_id", "calls.stop_id", "calls.time_s")
        .toDF("trip_id", "stop_ids", "times")
    )
    located_calls = F.filter(
        arrays_zip("stop_ids", "locations", "times"),
        lambda call: call["locations"].isNotNull(),
    )
    hops = build_entry_segments(
        lookup_array_elements(trips, "stop_ids", locations, "locations"),
        transform(located_calls, to_timed_stop),
    )
    passthrough_columns = ("trip_id", "from_s", "to_s", "lo_s", "start_s", "end_s")
    flattened_hops = hops.select(*passthrough_columns, "stop.*", "to_stop.*")
    return flattened_hops.toDF(
        *passthrough_columns, "from_stop", "from_location", "to_stop", "to_location"
    )


def geo_positions(
    calls: Calls, stops: DataFrame, grid: TimeGrid = TEN_MINUTE_GRID
) -> DataFrame:
    """Interpolate each running trip's ``lat`` and ``lon`` at every grid time, skipping stops without a location."""
    hops = _build_located_hops(calls, stop_locations(stops))
    coordinates = [
        interpolate("probe_s", f"from_location.{field}", f"to_location.{field}").alias(
            field
        )
        for field in ("lat", "lon")
    ]
    return explode_segments_on_grid(hops, grid).select(
        "trip_id", "probe_s", "from_stop", "to_stop", *coordinates
    )


def running_trip_counts(
    calls: Calls, route_trips: DataFrame, grid: TimeGrid = TEN_MINUTE_GRID
) -> DataFrame:
    """Count the ``running`` trips of each route at every grid time."""
    grid_times = grid.marks_within(col("start_s") + 1, col("end_s"))
    return (
        calls.spans()
        .join(route_trips, "trip_id")
        .select("route_id", explode(grid_times).alias("probe_s"))
        .groupBy("route_id", "probe_s")
        .agg(
            clock_label("probe_s", with_seconds=False).alias("label"),
            count("*").alias("running"),
        )
    )
