"""Clean and order each trip's calls (stop events), the input to nearly every feed-wide job."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    get,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from tripweave.functions.parsing import is_integer, is_time, parse_valid_time_to_seconds
from tripweave.operators.calendar import select_trip_ids
from tripweave.operators.stops import map_stops_to_places, with_place
from tripweave.scaling import ordering
from tripweave.scaling.joins import unskewed_join, prefilter_by_bitmap, lookup_join
from tripweave.scaling.scratch import materialize
from tripweave.scaling.sizing import has_large_groups, is_broadcastable

CALL_ORDER = ("stop_sequence", "time_s", "stop_id")


def has_oversized_trips(stop_times: DataFrame) -> bool:
    """Check whether any trip id has too many rows for one task, e.g. due to a placeholder id or mass duplicates."""
    return has_large_groups(stop_times.where(col("trip_id").isNotNull()), ["trip_id"])


def deduplicate_trip_rows(df: DataFrame, *, split: bool) -> DataFrame:
    """Drop duplicate rows, using map-side aggregation before the shuffle.

    When no trip is oversized (``split`` is false), the data is partitioned by ``trip_id`` alone, so
    downstream per-trip windows, joins and aggregations need no further shuffle.
    """
    if split:
        return df.distinct()
    fields = struct(*(name for name in df.columns if name != "trip_id"))
    return (
        df.groupBy("trip_id")
        .agg(collect_set(fields).alias("rows"))
        .select("trip_id", inline("rows"))
    )


def trip_segments(
    events: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    endpoint_cols: Mapping[str, str],
    *,
    split: bool,
) -> DataFrame:
    """Pair each timed stop of a trip with the next one.

    A segment keeps its first stop's columns and adds ``segment_no``, ``from_s`` and ``to_s``, and the
    trip's ``start_s`` and ``end_s``. ``lo_s`` is the running maximum time: a vehicle is on the segment
    from ``lo_s`` until ``to_s``, so it is on at most one segment at a time even if times decrease.
    ``endpoint_cols`` maps a name to the column to output as ``from_NAME``, ``to_NAME`` and ``first_NAME``.
    """
    scans = {
        "segment_no": ordering.row_number_scan(),
        "to_s": ordering.following("time_s"),
        "lo_s": ordering.running_max("time_s"),
        "start_s": ordering.first("time_s"),
        "end_s": ordering.last("time_s"),
        **{
            f"to_{name}": ordering.following(column)
            for name, column in endpoint_cols.items()
        },
        **{
            f"first_{name}": ordering.first(column)
            for name, column in endpoint_cols.items()
        },
    }
    return (
        ordering.in_order(events, keys, order_by, split=split, **scans)
        .where(col("to_s").isNotNull())
        .withColumn("segment_no", col("segment_no").cast("int"))
        .withColumnsRenamed(
            {
                "time_s": "from_s",
                **{column: f"from_{name}" for name, column in endpoint_cols.items()},
            }
        )
    )


@dataclass(frozen=True)
class Calls:
    """The valid rows of ``stop_times``: ``trip_id``, ``stop_sequence``, ``time_s`` and ``stop_id``.

    Rows with a null or malformed field are dropped. Duplicate rows count once, and a trip's calls are
    ordered by ``CALL_ORDER``. ``split`` is true if any trip is too large for one task, in which
    case all ordered operations are computed in slices.
    """

    rows: DataFrame
    split: bool

    @classmethod
    def of(cls, stop_times: DataFrame) -> Calls:
        """Build the calls of all trips, regardless of service date."""
        has_ids = col("trip_id").isNotNull() & col("stop_id").isNotNull()
        rows = stop_times.where(
            has_ids & is_integer("stop_sequence") & is_time("departure_time")
        ).select(
            "trip_id",
            col("stop_sequence").try_cast("int").alias("stop_sequence"),
            parse_valid_time_to_seconds("departure_time").alias("time_s"),
            "stop_id",
        )
        return cls(rows, has_oversized_trips(stop_times))

    def on(self, trips: DataFrame) -> Calls:
        """Filter to the calls of the given trips."""
        return replace(
            self, rows=self.join_trips(self.rows, select_trip_ids(trips), "left_semi")
        )

    def during(self, trips: DataFrame, from_s: int, until_s: int) -> Calls:
        """Return all calls of the given trips that may have a hop between ``from_s`` and ``until_s``, inclusive.

        Most calls of other trips are filtered out at scan time.
        """
        calls_in_range = self.rows.where(col("time_s").between(from_s, until_s))
        candidate_trips = (
            calls_in_range.groupBy("trip_id")
            .count()
            .where(col("count") > 1)
            .select("trip_id")
        )
        selected_trips = materialize(
            unskewed_join(
                candidate_trips, select_trip_ids(trips), ["trip_id"], "left_semi"
            )
        )
        rows = (
            self.rows
            if is_broadcastable(selected_trips)
            else prefilter_by_bitmap(self.rows, selected_trips, ["trip_id"])
        )
        return replace(self, rows=rows).on(selected_trips)

    def with_places(self, stops: DataFrame) -> Calls:
        """Add each call's ``place``: its station, or its stop if it has none."""
        return replace(
            self, rows=with_place(self.rows, stops, spread_by=["trip_id", "time_s"])
        )

    def with_stop_facts(self, stop_attributes: DataFrame, how: str = "inner") -> Calls:
        """Join a lookup table with one row per ``stop_id``; ``how="left"`` keeps unmatched calls."""
        return replace(
            self,
            rows=lookup_join(
                self.rows,
                stop_attributes,
                ["stop_id"],
                how,
                spread_by=["trip_id", "time_s"],
            ),
        )

    def join_trips(
        self, df: DataFrame, trips: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join rows derived from these calls to trip attributes, salting the join only if needed."""
        if self.split:
            return lookup_join(df, trips, ["trip_id"], how, spread_by=df.columns)
        return unskewed_join(df, trips, ["trip_id"], how)

    def distinct(self) -> DataFrame:
        """Return the deduplicated calls."""
        return deduplicate_trip_rows(self.rows, split=self.split)

    def in_order(self, **scans: ordering.Scan) -> DataFrame:
        """Return one row per call, with window columns computed over its trip."""
        return ordering.in_order(
            self.distinct(), ["trip_id"], CALL_ORDER, split=self.split, **scans
        )

    def hops(self, **endpoint_cols: str) -> DataFrame:
        """Return one row per pair of consecutive calls; see :func:`trip_segments`."""
        return trip_segments(
            self.distinct(), ["trip_id"], CALL_ORDER, endpoint_cols, split=self.split
        )

    def moves(self, stops: DataFrame) -> DataFrame:
        """Return the number of ``calls`` and the minimum run time, ``fastest_s``, per ``place`` and ``next_place``.

        ``next_place`` is null where a trip ends. Negative run times are excluded from the minimum. Calls are
        pre-aggregated by stop before the place lookup, so individual calls are shuffled only by trip.
        """
        ordered = self.in_order(
            next_place=ordering.following("stop_id"),
            next_s=ordering.following("time_s"),
        )
        group_cols = ("place", "next_place")
        run_s = col("next_s") - col("time_s")
        aggs = F.sum("calls").alias("calls"), F.min("fastest_s").alias("fastest_s")
        call_cols = {
            "place": col("stop_id"),
            "calls": lit(1),
            "fastest_s": when(run_s >= 0, run_s),
        }
        by_stop_pair = ordered.withColumns(call_cols).groupBy(*group_cols).agg(*aggs)
        return (
            map_stops_to_places(by_stop_pair, stops, *group_cols)
            .groupBy(*group_cols)
            .agg(*aggs)
        )

    def spans(self, *, counted: bool = False) -> DataFrame:
        """Return each trip's ``origin``, ``destination``, ``start_s`` and ``end_s``, from its first and last calls.

        ``counted`` adds the number of ``calls``, which requires deduplicating first.
        """
        call = struct(*CALL_ORDER)
        by_trip = (self.distinct() if counted else self.rows).groupBy("trip_id")
        spans = by_trip.agg(
            F.min(call)["stop_id"].alias("origin"),
            F.max(call)["stop_id"].alias("destination"),
            F.min(call)["time_s"].alias("start_s"),
            F.max(call)["time_s"].alias("end_s"),
            count("*").alias("calls"),
        )
        return spans if counted else spans.drop("calls")

    def lists(self) -> DataFrame:
        """Return one row per trip with its ``calls`` as a sorted array, for results that need the whole trip."""
        extra_cols = [
            name for name in self.rows.columns if name not in ("trip_id", *CALL_ORDER)
        ]
        calls = sort_array(collect_set(struct(*CALL_ORDER, *extra_cols)))
        return self.rows.groupBy("trip_id").agg(calls.alias("calls"))

    def patterns(self, column: str) -> DataFrame:
        """Return the distinct per-trip sequences of ``column``: ``pattern_id``, ``seq``, the value and the next value.

        Most trips share a sequence, so this greatly reduces the input to work that ignores times. A trip
        too large to collect into one row is not deduplicated and becomes its own pattern.
        """
        next_col = f"next_{column}"
        if self.split:
            regular, oversized = ordering.split_by_group_size(self.rows, ["trip_id"])
            scans = {
                "seq": ordering.row_number_scan(),
                next_col: ordering.following(column),
            }
            oversized_patterns = (
                Calls(oversized, split=True)
                .in_order(**scans)
                .withColumnRenamed("trip_id", "pattern_id")
            )
            regular_patterns = Calls(regular, split=False).patterns(column)
            return regular_patterns.union(
                oversized_patterns.select(*regular_patterns.columns)
            )
        by_sequence = self.lists().groupBy(col("calls")[column].alias("sequence"))
        return (
            by_sequence.agg(F.min("trip_id").alias("pattern_id"))
            .select("*", posexplode("sequence").alias("index", column))
            .withColumn("seq", col("index") + 1)
            .select("pattern_id", "seq", column, get("sequence", "seq").alias(next_col))
        )
