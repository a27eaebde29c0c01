"""The axes of an area's drawings.

The map has a bus axis and a rail axis that cross at the hub. The time-distance diagram has one axis
in three sections: a left side, the centre stop and a right side. Names recur on both sides, so there
a stop is known by its name plus its side.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    length,
    lit,
    posexplode,
    size,
    transform,
    when,
)

from tripweave.functions.scales import scale_slot, get_axis_index
from tripweave.operators.timetables import BUS, RAIL
from tripweave.scaling.joins import lookup_join

# Sizes of the drawings, in pixels.
MAP_EXTENT = 500
DIAGRAM_EXTENT = 1180

# A stop's key on a side of the diagram is its name, the separator and the side.
LEFT, RIGHT = "A", "B"
SIDE_SEPARATOR = "|"


def by_network(bus: Column | str, rail: Column | str) -> Column:
    """One of two values, by the row's ``network``; null for any other network."""
    return when(col("network") == BUS, bus).when(col("network") == RAIL, rail)


def with_area_settings(
    rows: DataFrame, areas: DataFrame, how: str = "inner", *, spread_by: str
) -> DataFrame:
    """Add the settings of each row's area, and ``axis``, the map axis of the row's network."""
    matched = lookup_join(rows, areas, ["area_id"], how, spread_by=[spread_by])
    return matched.withColumn("axis", by_network(col("bus_axis"), col("rail_axis")))


def locate_stops(events: DataFrame) -> DataFrame:
    """Add each stop's ``slot`` on ``axis``; null if the axis lacks the name."""
    return events.withColumn("slot", get_axis_index("stop", "axis"))


def with_segment_slots(segments: DataFrame) -> DataFrame:
    """Add ``from_slot`` and ``to_slot``, the slots of each segment's two stops on ``axis``."""
    return segments.withColumns(
        {
            "from_slot": get_axis_index("stop", "axis"),
            "to_slot": get_axis_index("to_stop", "axis"),
        }
    )


def side_key(name: Column, side: Column | str) -> Column:
    """A stop's key on one side of the diagram."""
    return concat(name, lit(SIDE_SEPARATOR), lit(side))


def strip_side_key(key: Column) -> Column:
    """The label of a diagram key: one with a separator anywhere loses its last two characters."""
    return when(key.contains(SIDE_SEPARATOR), F.left(key, length(key) - 2)).otherwise(
        key
    )


def diagram_axis_keys() -> Column:
    """The keys along an area's diagram, from left to right."""
    left = transform("left_stops", lambda name: side_key(name, LEFT))
    right = transform("right_stops", lambda name: side_key(name, RIGHT))
    return concat(left, array("centre_stop"), right)


def build_stop_axis(areas: DataFrame, keys: Column, extent: float) -> DataFrame:
    """One row per element of an axis: its ``slot``, its ``stop_key`` and ``x``, evenly spaced."""
    sized = areas.withColumn("_keys", keys).withColumn("_slots", size("_keys"))
    slots = sized.select("*", posexplode("_keys").alias("slot", "stop_key"))
    return slots.withColumn("x", scale_slot(col("slot"), col("_slots"), extent)).drop(
        "_keys", "_slots"
    )


def area_axes(
    areas: DataFrame,
    map_extent: float = MAP_EXTENT,
    diagram_extent: float = DIAGRAM_EXTENT,
) -> DataFrame:
    """The labelled slots of every area's ``bus``, ``rail`` and ``diagram`` axes."""

    def ticks(
        axis: str, keys: Column, extent: float, side: Column, label: Column
    ) -> DataFrame:
        slots = build_stop_axis(areas, keys, extent).withColumns(
            {"axis": lit(axis), "side": side, "label": label}
        )
        return slots.select("area_id", "axis", "slot", "stop_key", "side", "label", "x")

    key = col("stop_key")
    no_side = lit(None).cast("string")
    centre = size("left_stops")
    side = when(col("slot") < centre, LEFT).when(col("slot") > centre, RIGHT)
    return (
        ticks(BUS, col("bus_axis"), map_extent, no_side, key)
        .union(ticks(RAIL, col("rail_axis"), map_extent, no_side, key))
        .union(
            ticks(
                "diagram",
                diagram_axis_keys(),
                diagram_extent,
                side,
                strip_side_key(key),
            )
        )
    )
