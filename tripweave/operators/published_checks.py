"""Data quality checks for published timetables, and comparison against a newer feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_max,
    array_min,
    array_size,
    bool_or,
    col,
    count_if,
    flatten,
    lit,
    max_by,
    min_by,
    transform,
    when,
)

from tripweave.functions.parsing import parse_time
from tripweave.functions.scales import get_axis_index
from tripweave.operators.axes import by_network, locate_stops, with_area_settings
from tripweave.operators.positions import (
    BUS_FROM_HUB,
    BUS_OTHER,
    RAIL_FROM_ORIGIN,
    RAIL_OTHER,
    starts_at_origin,
    with_direction,
)
from tripweave.operators.published import PUBLISHED_KEYS, parse_bodies
from tripweave.operators.timetables import get_timed_events
from tripweave.scaling.sizing import repartition_if_small


def build_file_reports(files: DataFrame, areas: DataFrame) -> DataFrame:
    """Return one row per file with a ``readable`` flag and, if readable, counts of issues that affect the viewer."""
    parsed_files = parse_bodies(
        with_area_settings(
            repartition_if_small(files, "file_id"), areas, "left", spread_by="file_id"
        )
    )
    file_arrays = (
        parsed_files.withColumn("trip_ids", array_compact("entries.trip_id"))
        .withColumn(
            "stop_lists", F.filter("entries.stops", lambda stops: array_size(stops) > 0)
        )
        .withColumn("stops", flatten("stop_lists"))
        .withColumn(
            "times",
            array_compact(transform("stops", lambda stop: parse_time(stop["time"]))),
        )
    )
    size = array_size
    counts = {
        "entries": size("entries"),
        "empty_entries": size("entries") - size("stop_lists"),
        "repeated_entries": size("trip_ids") - size(array_distinct("trip_ids")),
        "stop_events": size("stops"),
        "untimed": size("stops") - size("times"),
        "off_axis": size(
            F.filter(
                "stops", lambda stop: get_axis_index(stop["stop"], "axis").isNull()
            )
        ),
    }
    return file_arrays.select(
        "file_id",
        col("entries").isNotNull().alias("readable"),
        *(count.cast("long").alias(name) for name, count in counts.items()),
        array_min("times").alias("first_s"),
        array_max("times").alias("last_s"),
    )


def find_wrong_lane_entries(entries: DataFrame) -> DataFrame:
    """Find entries whose actual ``heading`` along the axis differs from the ``direction`` they are drawn in."""
    on_axis_seq = when(col("slot").isNotNull(), col("seq"))
    endpoints = (
        locate_stops(get_timed_events(entries))
        .groupBy(*PUBLISHED_KEYS, "trip_id", "network")
        .agg(
            min_by(starts_at_origin("stop"), "seq").alias("from_origin"),
            min_by("slot", on_axis_seq).alias("first_slot"),
            max_by("slot", on_axis_seq).alias("last_slot"),
        )
    )
    # The hub is the first stop on the bus axis, while the rail origin is the last stop on the rail axis.
    slot_delta = col("last_slot") - col("first_slot")
    heading = when(slot_delta > 0, by_network(BUS_FROM_HUB, RAIL_OTHER)).when(
        slot_delta < 0, by_network(BUS_OTHER, RAIL_FROM_ORIGIN)
    )
    return (
        with_direction(endpoints, col("from_origin"))
        .select(
            *PUBLISHED_KEYS,
            "trip_id",
            "direction",
            heading.alias("heading"),
            "first_slot",
            "last_slot",
        )
        .where(col("heading") != col("direction"))
    )


def compare_editions(old_entries: DataFrame, new_entries: DataFrame) -> DataFrame:
    """Count the departure times ``kept``, ``added`` and ``dropped`` per area, network and stop.

    Trip IDs change between editions, so only the times are compared.
    """
    stop_keys = ["area_id", "network", "stop"]

    def select_departures(entries: DataFrame, is_new: bool) -> DataFrame:
        return (
            get_timed_events(entries)
            .select(*stop_keys, "time_s", lit(is_new).alias("is_new"))
            .dropna(subset="stop")
        )

    in_old, in_new = col("old"), col("new")
    return (
        select_departures(old_entries, False)
        .union(select_departures(new_entries, True))
        .groupBy(*stop_keys, "time_s")
        .agg(bool_or(~col("is_new")).alias("old"), bool_or("is_new").alias("new"))
        .groupBy(*stop_keys)
        .agg(
            count_if(in_old & in_new).alias("kept"),
            count_if(~in_old).alias("added"),
            count_if(~in_new).alias("dropped"),
        )
    )
