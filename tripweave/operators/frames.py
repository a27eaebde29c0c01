"""Rendering data for viewers. A *probe* is a request for one area at one time, and its *frame* is the result."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, get, inline, lit, struct, when

from tripweave.functions.clock import clock_label
from tripweave.operators.axes import LEFT, RIGHT, diagram_axis_keys, with_area_settings
from tripweave.operators.positions import (
    build_axis_segments,
    grid_positions,
    map_layout_columns,
    starts_at_origin,
    compute_vehicle_positions,
    with_direction,
    with_map_xy,
)
from tripweave.operators.published import PUBLISHED_KEYS, explode_entries
from tripweave.operators.timetables import ENTRY_KEYS, timed_stops
from tripweave.operators.trajectories import build_side_path, trip_paths
from tripweave.scaling import ordering
from tripweave.scaling.joins import lookup_join
from tripweave.scaling.scratch import materialize
from tripweave.scaling.sizing import has_large_groups

ENTER, EXIT = "enter", "exit"
PROBE_ORDER = ("sent_at", "probe_id")
FRAME_COLUMNS = (
    "probe_id",
    *PUBLISHED_KEYS,
    "area_id",
    "network",
    "type",
    "trip_id",
    "direction",
    "pos",
)
MARKER_DECIMALS = 6


def deduplicate_probes(probes: DataFrame, *extra_columns: str) -> DataFrame:
    """Deduplicate redelivered probes, keeping only the ID, area, time and ``extra_columns``."""
    return probes.select("probe_id", "area_id", "probe_s", *extra_columns).distinct()


def build_frames(segments: DataFrame, probes: DataFrame) -> DataFrame:
    """Return the running vehicles in each probe's frame. ``probes`` may be a streaming DataFrame."""
    return compute_vehicle_positions(segments, deduplicate_probes(probes)).select(
        *FRAME_COLUMNS
    )


def compute_map_points(entries: DataFrame, probes: DataFrame) -> DataFrame:
    """Return each frame's vehicles that have map coordinates, with ``x``, ``y`` and the frame's ``clock`` label.

    The area layout is attached to the segments to avoid shuffling the much larger positions table.
    """
    layout = map_layout_columns()
    segments = build_axis_segments(
        entries.withColumns(layout), [*PUBLISHED_KEYS, *layout]
    )
    labelled_probes = deduplicate_probes(probes).withColumn(
        "clock", clock_label("probe_s")
    )
    points = with_map_xy(
        compute_vehicle_positions(
            segments.dropna(subset=["from_slot", "to_slot"]), labelled_probes
        )
    )
    return points.select(
        "probe_id",
        *PUBLISHED_KEYS,
        "network",
        "type",
        "trip_id",
        "direction",
        "clock",
        "x",
        "y",
    )


def diff_snapshots(snapshots: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key appears in only one of two snapshots, using null-safe key comparison.

    The ``change`` column must be ``ENTER`` for rows of the new snapshot and ``EXIT`` for rows of the old one.
    """
    key_window = Window.partitionBy(*keys)
    is_enter = col("change") == ENTER
    in_one_snapshot = F.min(is_enter).over(key_window) == F.max(is_enter).over(
        key_window
    )
    return (
        snapshots.withColumn("_one_sided", in_one_snapshot)
        .where("_one_sided")
        .drop("_one_sided")
    )


def compute_marker_changes(segments: DataFrame, probes: DataFrame) -> DataFrame:
    """Return the markers that enter and exit between consecutive frames of a session.

    Markers are keyed by lane and position rather than by trip, so a vehicle that moved produces both an
    exit and an enter. Each frame is computed once and reused as the old snapshot for the next frame.
    """
    session_probes = ordering.in_order(
        deduplicate_probes(probes, "session_id", "sent_at"),
        ["session_id"],
        PROBE_ORDER,
        split=has_large_groups(probes, ["session_id"]),
        next_probe_id=ordering.following("probe_id"),
    )
    snapshot_tags = array(
        struct(col("probe_id").alias("frame_id"), lit(ENTER).alias("change")),
        struct(col("next_probe_id").alias("frame_id"), lit(EXIT).alias("change")),
    )
    markers = (
        compute_vehicle_positions(segments, session_probes)
        .withColumn("marker", F.round("pos", MARKER_DECIMALS))
        .select("*", inline(snapshot_tags))
        .where(col("frame_id").isNotNull())
    )
    changes = diff_snapshots(
        markers, ["frame_id", "area_id", "network", "direction", "marker"]
    )
    return changes.select(
        col("frame_id").alias("probe_id"),
        "change",
        *PUBLISHED_KEYS,
        "session_id",
        "trip_id",
        "direction",
        "pos",
    )


def select_trips(entries: DataFrame, trip_keys: DataFrame) -> DataFrame:
    """Return the entries whose ``area_id`` and ``trip_id`` appear in ``trip_keys``."""
    join_keys = ["area_id", "trip_id"]
    return lookup_join(
        entries,
        trip_keys.select(*join_keys).distinct(),
        join_keys,
        "left_semi",
        spread_by=PUBLISHED_KEYS,
    )


def get_hovered_trips(entries: DataFrame, probes: DataFrame) -> DataFrame:
    """Return the diagram paths of each probe's hovered trip, and the trip's position if it is running."""
    trip_keys = ["area_id", "trip_id"]
    hover_probes = probes.where(col("hover_trip_id").isNotNull())
    hovers = deduplicate_probes(hover_probes, "hover_trip_id").withColumnRenamed(
        "hover_trip_id", "trip_id"
    )
    hovered_entries = materialize(select_trips(entries, hovers))

    paths = trip_paths(hovered_entries).select(
        *trip_keys, *PUBLISHED_KEYS, "side", "points"
    )
    positions = compute_vehicle_positions(
        build_axis_segments(hovered_entries, PUBLISHED_KEYS), hovers, trip_keys
    )
    position_keys = ["probe_id", *PUBLISHED_KEYS]
    return (
        lookup_join(hovers, paths, trip_keys, spread_by=["probe_id"])
        .join(
            positions.select(*position_keys, "pos", "direction"), position_keys, "left"
        )
        .withColumn("running", col("direction").isNotNull())
        .select(
            *position_keys, "side", "trip_id", "points", "running", "pos", "direction"
        )
    )


def build_site_drawings(files: DataFrame, areas: DataFrame) -> DataFrame:
    """Return the direction, both diagram paths and the positions of each entry in a published folder's files.

    Each entry is processed within a single row, so its times are parsed once and no regrouping is needed.
    """
    area_files = with_area_settings(
        files.select("area_id", "network", "selection", "type", "entries"),
        areas,
        spread_by="selection",
    )
    entries = explode_entries(
        area_files.withColumn("diagram_axis", diagram_axis_keys())
    ).withColumn("timed", timed_stops())
    first_stop = get("timed", 0)
    return with_direction(entries, starts_at_origin(first_stop["stop"])).select(
        *ENTRY_KEYS,
        "type",
        when(first_stop.isNotNull(), col("direction")).alias("direction"),
        build_side_path("timed", LEFT).alias("path_a"),
        build_side_path("timed", RIGHT).alias("path_b"),
        grid_positions("timed").alias("positions"),
    )
