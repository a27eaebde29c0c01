"""Each trip's line in the time-distance diagram: stops across, time down.

A train is drawn on each side that lists its stop, so it passes through the hub on both. A bus is
mirrored on both sides, and its two lines meet at the centre stop. These operators take entries that
have their area's settings, and work row by row without a shuffle.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    try_divide,
    when,
)

from tripweave.functions.clock import HOUR_S, count_elapsed_periods
from tripweave.functions.scales import scale_slot, get_axis_index
from tripweave.operators.axes import (
    DIAGRAM_EXTENT,
    LEFT,
    RIGHT,
    by_network,
    diagram_axis_keys,
    side_key,
)
from tripweave.operators.timetables import (
    BUS,
    drop_empty_trips,
    get_timed_events,
    timed_stops,
)


@dataclass(frozen=True)
class TimeAxis:
    """The diagram's vertical axis; by default 05:00:00 to 25:45:00 over 14,860 pixels."""

    start_s: int = 18000
    end_s: int = 92700
    extent: float = 14860.0

    def y(self, seconds: Column) -> Column:
        """The height of a service time. Times outside the window fall off the drawing."""
        return (seconds - self.start_s) / (self.end_s - self.start_s) * self.extent


DEFAULT_TIME_AXIS = TimeAxis()


def mirror_sides(events: DataFrame) -> DataFrame:
    """Put every stop on both sides of the diagram, as a bus is drawn."""
    return events.withColumn("side", explode(lit([LEFT, RIGHT])))


def filter_listed_sides(mirrored: DataFrame) -> DataFrame:
    """Keep a train's stop only on the sides that list it."""
    section = when(col("side") == LEFT, col("left_stops")).otherwise(col("right_stops"))
    return mirrored.where(
        (col("network") == BUS) | array_contains(section, col("stop"))
    )


def stops_in_section(stops: Column | str, names: Column) -> Column:
    """Those of an entry's stops that a section of the diagram lists, in their order."""
    return F.filter(stops, lambda stop: array_contains(names, stop["stop"]))


def diagram_key(stop: Column, side: str | None = None) -> Column:
    """The key under which a stop is drawn on a ``side``, by default the row's; a bus has one key at the centre."""
    at_centre = (col("network") == BUS) & (stop == col("centre_stop"))
    return when(at_centre, stop).otherwise(side_key(stop, side or col("side")))


def with_time_coordinate(
    events: DataFrame, time_axis: TimeAxis = DEFAULT_TIME_AXIS
) -> DataFrame:
    """Add ``y``, and whether the event is ``in_window`` and so visible."""
    seconds = col("time_s")
    in_window = seconds.between(time_axis.start_s, time_axis.end_s)
    return events.withColumns({"y": time_axis.y(seconds), "in_window": in_window})


def compute_trajectory_points(
    entries: DataFrame, time_axis: TimeAxis = DEFAULT_TIME_AXIS
) -> DataFrame:
    """One row per named, timed stop and ``side``, with its ``stop_key``, ``x`` in slots and ``y``."""
    stop = col("stop")
    events = get_timed_events(
        entries.withColumn("diagram_axis", diagram_axis_keys())
    ).where(stop.isNotNull())
    points = (
        filter_listed_sides(mirror_sides(events))
        .withColumn("stop_key", diagram_key(stop))
        .withColumn("x", get_axis_index("stop_key", "diagram_axis").cast("double"))
    )
    return with_time_coordinate(points, time_axis)


def _filter_named_stops(timed: Column | str) -> Column:
    return F.filter(timed, lambda stop: stop["stop"].isNotNull())


def _get_side_stops(drawn: Column, section: str) -> Column:
    return by_network(drawn, stops_in_section(drawn, col(section)))


def _explode_entry_sides(entries: DataFrame) -> DataFrame:
    """One row per entry and ``side``, whose ``stops`` are those drawn there, with ``seq`` and ``time_s``."""

    def on_side(side: str, section: str) -> Column:
        return struct(
            lit(side).alias("side"),
            _get_side_stops(col("drawn"), section).alias("stops"),
        )

    prepared = entries.withColumns(
        {
            "drawn": _filter_named_stops(timed_stops()),
            "diagram_axis": diagram_axis_keys(),
        }
    ).drop("stops")
    sides = array(on_side(LEFT, "left_stops"), on_side(RIGHT, "right_stops"))
    return drop_empty_trips(prepared.select("*", inline(sides)))


def _get_stop_x(stop: Column, side: str | None = None) -> Column:
    return get_axis_index(diagram_key(stop["stop"], side), "diagram_axis").cast(
        "double"
    )


def _build_points(
    stops: Column | str, time_axis: TimeAxis, side: str | None = None
) -> Column:
    return transform(
        stops,
        lambda stop: struct(
            _get_stop_x(stop, side).alias("x"), time_axis.y(stop["time_s"]).alias("y")
        ),
    )


def trip_paths(
    entries: DataFrame, time_axis: TimeAxis = DEFAULT_TIME_AXIS
) -> DataFrame:
    """One row per entry and ``side`` that it has a stop on, with its ``points`` in timetable order."""
    return _explode_entry_sides(entries).withColumn(
        "points", _build_points("stops", time_axis)
    )


def build_side_path(
    timed: str, side: str, time_axis: TimeAxis = DEFAULT_TIME_AXIS
) -> Column:
    """An entry's points of :func:`trip_paths` on one side, given the column of its :func:`timed_stops`.

    The row needs its area's ``diagram_axis``. A side without stops gives an empty array.
    """
    stops = _get_side_stops(
        _filter_named_stops(timed), "left_stops" if side == LEFT else "right_stops"
    )
    return coalesce(_build_points(stops, time_axis, side), array())


def build_line_tiles(
    entries: DataFrame,
    tile_s: int = HOUR_S,
    time_axis: TimeAxis = DEFAULT_TIME_AXIS,
    width: float = DIAGRAM_EXTENT,
) -> DataFrame:
    """The visible parts of all lines as straight pieces ``x1``, ``y1``, ``x2``, ``y2`` in pixels.

    Pieces are clipped to the window and cut where one ``tile`` of ``tile_s`` seconds meets the next, so
    a viewer can fetch just what is on screen. A piece that ends at a stop off the axis is not drawn.
    """
    pieces = (
        _explode_entry_sides(entries)
        .select("*", posexplode("stops").alias("index", "here"))
        .withColumn("next", get("stops", col("index") + 1))
        .withColumns(
            {
                "from_x": _get_stop_x(col("here")),
                "to_x": _get_stop_x(col("next")),
                "seq": col("here.seq"),
            }
        )
        .dropna(subset=["from_x", "to_x"])
    )
    from_s = col("here.time_s")
    to_s = col("next.time_s")
    first_s = greatest(least(from_s, to_s), lit(time_axis.start_s))
    last_s = least(greatest(from_s, to_s), lit(time_axis.end_s))

    def tile_of(seconds: Column) -> Column:
        return count_elapsed_periods(
            least(seconds, lit(time_axis.end_s - 1)) - time_axis.start_s, tile_s
        )

    visible = (first_s < last_s) | ((from_s == to_s) & (first_s == last_s))
    tiles = when(
        visible, sequence(tile_of(first_s), tile_of(greatest(first_s, last_s - 1)))
    )
    top_s = time_axis.start_s + col("tile") * tile_s

    def corner(name: str, seconds: Column, if_level: float) -> dict[str, Column]:
        at_s = least(greatest(seconds, top_s), top_s + tile_s, lit(time_axis.end_s))
        progress = coalesce(try_divide(at_s - from_s, to_s - from_s), lit(if_level))
        slot = col("from_x") + progress * (col("to_x") - col("from_x"))
        return {
            f"x{name}": scale_slot(slot, size("diagram_axis"), width),
            f"y{name}": time_axis.y(at_s),
        }

    return pieces.withColumn("tile", explode(tiles)).withColumns(
        corner("1", from_s, 0.0) | corner("2", to_s, 1.0)
    )
