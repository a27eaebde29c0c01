"""Compute events between calls: passing a stop without calling, and meeting or overtaking another trip."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    explode,
    expr,
    get,
    greatest,
    least,
    sequence,
    signum,
    struct,
    when,
)

from tripweave.functions.clock import count_elapsed_periods
from tripweave.operators.axes import with_segment_slots, with_area_settings
from tripweave.operators.published import PUBLISHED_KEYS
from tripweave.operators.timetables import build_entry_segments, timed_stops
from tripweave.scaling.intervals import BUCKET_S
from tripweave.scaling.joins import self_join_pairs, add_column_suffix
from tripweave.scaling.scratch import materialize

DRAWING_KEYS = ("area_id", "network")
LINE_COLUMNS = ("from_s", "to_s", "from_slot", "to_slot")


def build_drawn_segments(entries: DataFrame) -> DataFrame:
    """Return the line segments of published trips, between stops that have a time and are on the axis."""
    stops_on_axis = F.filter(
        timed_stops(), lambda stop: array_contains("axis", stop["stop"])
    )
    segments = with_segment_slots(build_entry_segments(entries, stops_on_axis))
    return segments.select(
        *PUBLISHED_KEYS, "seq", "trip_id", *DRAWING_KEYS, *LINE_COLUMNS
    )


def passing_times(segments: DataFrame, areas: DataFrame) -> DataFrame:
    """Linearly interpolate the time at which a trip passes each axis ``slot`` that it skips."""
    min_slot = least("from_slot", "to_slot")
    max_slot = greatest("from_slot", "to_slot")
    skip_segments = segments.where(
        (col("from_s") <= col("to_s")) & (max_slot - min_slot > 1)
    )
    skipped_slot = explode(sequence(min_slot + 1, max_slot - 1))
    skipped_stops = with_area_settings(
        skip_segments, areas, spread_by="file_id"
    ).withColumn("slot", skipped_slot)
    run_s = (col("to_s") - col("from_s")).cast("long")
    elapsed_s = (
        run_s * (col("slot") - col("from_slot")) / (col("to_slot") - col("from_slot"))
    )
    return skipped_stops.select(
        *PUBLISHED_KEYS,
        "seq",
        "slot",
        "trip_id",
        get("axis", "slot").alias("stop"),
        (col("from_s") + elapsed_s).alias("time_s"),
    )


def _find_crossing_lines(lines: DataFrame) -> DataFrame:
    """Return the pairs ``line_a``, ``line_b`` of distinct lines that cross, with ``kind``, ``time_s`` and ``pos``."""
    line = col("line")
    first_bucket = count_elapsed_periods(line["from_s"], BUCKET_S)
    first_gap = least(line["from_slot"], line["to_slot"])
    last_gap = greatest(first_gap, greatest(line["from_slot"], line["to_slot"]) - 1)
    cells = (
        lines.withColumn(
            "bucket",
            explode(
                sequence(
                    first_bucket, count_elapsed_periods(line["to_s"] - 1, BUCKET_S)
                )
            ),
        )
        .withColumn("gap", explode(sequence(first_gap, last_gap)))
        .withColumns(
            {
                "opens_bucket": col("bucket") == first_bucket,
                "opens_gap": col("gap") == first_gap,
            }
        )
    )
    candidate_pairs = self_join_pairs(
        cells, [*DRAWING_KEYS, "bucket", "gap"], spread_by=["line"]
    )
    is_first_common_cell = expr(
        "(opens_bucket_a OR opens_bucket_b) AND (opens_gap_a OR opens_gap_b)"
    )

    a, b = col("line_a"), col("line_b")

    def duration(segment: Column) -> Column:
        return (segment["to_s"] - segment["from_s"]).cast("long")

    def displacement(segment: Column) -> Column:
        return (segment["to_slot"] - segment["from_slot"]).cast("long")

    def scaled_position(segment: Column, at_s: Column) -> Column:
        return segment["from_slot"] * duration(segment) + (
            at_s - segment["from_s"]
        ) * displacement(segment)

    def scaled_position_diff(at_s: Column) -> Column:
        # Scaling the position difference by both durations keeps it an integer, so its sign is exact.
        return scaled_position(a, at_s) * duration(b) - scaled_position(
            b, at_s
        ) * duration(a)

    start_s = greatest(a["from_s"], b["from_s"])
    end_s = least(a["to_s"], b["to_s"])
    start_diff = scaled_position_diff(start_s)
    end_diff = scaled_position_diff(end_s)
    crossings = candidate_pairs.where(
        (a < b)
        & is_first_common_cell
        & (start_s < end_s)
        & (signum(start_diff) * signum(end_diff) < 0)
    )
    return crossings.withColumn(
        "time_s", start_s + (end_s - start_s) * (start_diff / (start_diff - end_diff))
    ).select(
        *DRAWING_KEYS,
        "line_a",
        "line_b",
        when(displacement(a) * displacement(b) < 0, "meet")
        .otherwise("overtake")
        .alias("kind"),
        "time_s",
        (scaled_position(a, col("time_s")) / duration(a)).alias("pos"),
    )


def trajectory_crossings(segments: DataFrame) -> DataFrame:
    """Find where and when the lines of two entries in the same area and network cross; touching does not count.

    Identical lines are deduplicated, then compared only with lines between the same two stops in the
    same time bucket. Comparisons in skewed buckets are distributed across multiple tasks.
    """
    segment_key = struct(
        col("file_id").alias("file"), col("entry_no").alias("entry"), "seq"
    )
    valid_segments = segments.where(col("from_s") < col("to_s"))
    segment_lines = materialize(
        valid_segments.select(
            *DRAWING_KEYS,
            struct(*LINE_COLUMNS).alias("line"),
            segment_key.alias("piece"),
        )
    )

    crossings = _find_crossing_lines(segment_lines.drop("piece").distinct())
    for suffix in ("_a", "_b"):
        crossings = crossings.join(
            add_column_suffix(segment_lines, suffix, keep=DRAWING_KEYS),
            [*DRAWING_KEYS, f"line{suffix}"],
        )
    is_different_entry = (col("piece_a.file") != col("piece_b.file")) | (
        col("piece_a.entry") != col("piece_b.entry")
    )
    ordered_keys = {
        "a": least("piece_a", "piece_b"),
        "b": greatest("piece_a", "piece_b"),
    }
    key_cols = (
        key[field].alias(f"{field}_{side}")
        for side, key in ordered_keys.items()
        for field in ("file", "entry", "seq")
    )
    return crossings.where(is_different_entry).select(
        *key_cols, "kind", "time_s", "pos"
    )
