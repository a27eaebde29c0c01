"""Jobs that prepare data for the map and the time-distance diagram."""

from pyspark.sql import DataFrame, SparkSession

from tripweave.functions.clock import HOUR_S
from tripweave.operators import (
    axes,
    crossings,
    frames,
    positions,
    timetables,
    trajectories,
)
from tripweave.operators.published import PUBLISHED_KEYS, parse_published_entries
from tripweave.operators.timetables import ENTRY_KEYS
from tripweave.plans.steps import (
    DEFAULT_DATE,
    get_area_entries,
    get_active_calls,
    resolve_output_dir,
    publish_timetables_for_date,
    write_and_read_json_lines,
    get_viewer_entries,
    get_viewer_segments,
)
from tripweave.sources.json_arrays import SPLIT_BYTES
from tripweave.sources.tables import open_tables
from tripweave.sources.timetable_json import read_numbered_entries
from tripweave.sources.timetable_site import read_site

_TRIP_KEYS = ("area_id", "network", "type", "trip_id")


def load_timetables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all parseable published timetables into one table of stop events, tagged with their transit line."""
    entries = parse_published_entries(open_tables(spark, data_dir).timetable_files)
    events = timetables.with_service_seconds(timetables.stop_events(entries))
    return events.select(*PUBLISHED_KEYS, "seq", *_TRIP_KEYS, "stop", "time", "time_s")


def load_timetable_files(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Load stop events from standalone JSON timetable files, splitting large files across tasks."""
    events = timetables.with_service_seconds(
        timetables.stop_events(read_numbered_entries(spark, path, split_bytes))
    )
    return events.select("file", "entry_no", "seq", "trip_id", "stop", "time", "time_s")


def timetable_json_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert published JSON arrays to JSON Lines partitioned by network, dropping entries without stops."""
    entries = timetables.drop_empty_trips(
        parse_published_entries(open_tables(spark, data_dir).timetable_files)
    )
    records = entries.select(*PUBLISHED_KEYS, *_TRIP_KEYS, "stops")
    return write_and_read_json_lines(
        records, output_dir, "network", *PUBLISHED_KEYS, sharded=False
    )


def area_axes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each area's bus, rail and diagram axes as evenly spaced, labelled slots."""
    return axes.area_axes(open_tables(spark, data_dir).areas)


def vehicle_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each probe, compute the position and direction of every vehicle running in its area."""
    tables = open_tables(spark, data_dir)
    return frames.build_frames(get_viewer_segments(tables), tables.probes)


def vehicle_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute schematic map coordinates for each probe's vehicles, with one lane per direction."""
    tables = open_tables(spark, data_dir)
    return frames.compute_map_points(get_viewer_entries(tables), tables.probes)


def map_frame_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the map markers to add and remove between consecutive frames of a viewer session."""
    tables = open_tables(spark, data_dir)
    return frames.compute_marker_changes(get_viewer_segments(tables), tables.probes)


def hovered_trip_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the diagram paths and current position of each probe's hovered trip."""
    tables = open_tables(spark, data_dir)
    return frames.get_hovered_trips(get_viewer_entries(tables), tables.probes)


def trajectory_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert published timetables to diagram points, splitting rail trips by side and mirroring bus trips."""
    points = trajectories.compute_trajectory_points(
        get_viewer_entries(open_tables(spark, data_dir))
    )
    return points.select(
        *PUBLISHED_KEYS, "seq", "side", *_TRIP_KEYS, "stop_key", "x", "y", "in_window"
    )


def trajectory_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each published trip's path on each side of the diagram."""
    paths = trajectories.trip_paths(get_viewer_entries(open_tables(spark, data_dir)))
    return paths.select(*PUBLISHED_KEYS, "side", *_TRIP_KEYS, "points")


def diagram_tiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tile_s: int = HOUR_S,
) -> DataFrame:
    """Clip diagram paths to the time window and write them by area and tile (default: hourly) for a scrolling viewer."""
    segments = trajectories.build_line_tiles(
        get_viewer_entries(open_tables(spark, data_dir)), tile_s
    )
    tiles = segments.select(
        "area_id",
        "tile",
        *PUBLISHED_KEYS,
        "side",
        "seq",
        *_TRIP_KEYS[1:],
        "x1",
        "y1",
        "x2",
        "y2"
    )
    return write_and_read_json_lines(tiles, output_dir, "area_id", "tile")


def trajectory_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find where and when two published trips meet or overtake between stops."""
    return crossings.trajectory_crossings(
        crossings.build_drawn_segments(get_viewer_entries(open_tables(spark, data_dir)))
    )


def passing_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate the times at which express trips pass the axis stops they skip."""
    tables = open_tables(spark, data_dir)
    return crossings.passing_times(
        crossings.build_drawn_segments(get_viewer_entries(tables)), tables.areas
    )


def feed_to_positions(
    spark: SparkSession, data_dir: str, date: str = DEFAULT_DATE
) -> DataFrame:
    """Compute each area's vehicle positions directly from the feed, at ten-minute intervals over the service day."""
    segments = positions.build_axis_segments(
        get_area_entries(open_tables(spark, data_dir), date), ENTRY_KEYS
    )
    sampled_positions = positions.with_position(
        positions.explode_segments_on_grid(segments)
    )
    return sampled_positions.select(*ENTRY_KEYS, "probe_s", "direction", "pos")


def feed_to_trajectories(
    spark: SparkSession, data_dir: str, date: str = DEFAULT_DATE
) -> DataFrame:
    """Build each area's diagram paths directly from the feed."""
    paths = trajectories.trip_paths(
        get_area_entries(open_tables(spark, data_dir), date)
    )
    return paths.select(*ENTRY_KEYS, "side", "points")


def draw_published_timetables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    date: str = DEFAULT_DATE,
) -> DataFrame:
    """Publish the date's timetables, then read them back to build each trip's label, paths and positions."""
    tables = open_tables(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir)
    publish_timetables_for_date(tables, output_path, date)
    return frames.build_site_drawings(read_site(spark, output_path), tables.areas)


def geo_positions(
    spark: SparkSession, data_dir: str, date: str = DEFAULT_DATE
) -> DataFrame:
    """Compute the geographic position of every running vehicle, at ten-minute intervals over the service day."""
    tables = open_tables(spark, data_dir)
    return positions.geo_positions(get_active_calls(tables, date), tables.stops)
