"""Ordered window functions over groups that may be too large for one task.

A plain window sorts each group in a single task. :func:`in_order` can instead split a group into
contiguous slices, evaluate the window on each, and adjust the results using a one-row summary of each
slice. Both strategies return the same result.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    hll_sketch_agg,
    hll_union,
    hll_union_agg,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    nvl2,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tripweave.scaling.joins import lookup_join
from tripweave.scaling.scratch import materialize
from tripweave.scaling.sizing import get_max_group_rows, get_shuffle_partitions


class Scan(NamedTuple):
    """A window function and the rules for merging its per-slice results."""

    # Computes the value within one slice, given the window over that slice.
    local: Callable[[WindowSpec], Column]
    # Aggregates a slice into the summary that other slices need, given the rows' sort key.
    summary: Callable[[Column], Column]
    # Computes the value carried into a slice, given the summary column name and the window over a group's slices.
    carry: Callable[[str, WindowSpec], Column]
    # Computes the final value, given the local value, the carried value and the window over the slice.
    combine: Callable[[Column, Column, WindowSpec], Column]


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _use_carried_value(local: Column, carried: Column, window: WindowSpec) -> Column:
    return carried


def row_number_scan() -> Scan:
    """Return a scan for the 1-based row number within the group, as a bigint."""
    return Scan(
        local=lambda window: row_number().over(window).cast("long"),
        summary=lambda order: count("*"),
        carry=lambda summary_col, carry_window: F.sum(summary_col).over(
            _preceding_frame(carry_window)
        ),
        combine=lambda local, carried, window: local + coalesce(carried, lit(0)),
    )


def group_sum_scan(value: Column) -> Scan:
    """Return a scan for the sum of ``value`` over the whole group."""
    return Scan(
        local=lambda window: F.sum(value).over(_unbounded_frame(window)),
        summary=lambda order: F.sum(value),
        carry=lambda summary_col, carry_window: F.sum(summary_col).over(
            _unbounded_frame(carry_window)
        ),
        combine=_use_carried_value,
    )


def running_total(column: str) -> Scan:
    """Return a scan for the cumulative sum, including the current row."""
    return Scan(
        local=lambda window: F.sum(column).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        summary=lambda order: F.sum(column),
        carry=lambda summary_col, carry_window: F.sum(summary_col).over(
            _preceding_frame(carry_window)
        ),
        combine=lambda local, carried, window: coalesce(
            local + carried, local, carried
        ),
    )


def running_max(column: str) -> Scan:
    """Return a scan for the cumulative maximum, including the current row."""
    return Scan(
        local=lambda window: F.max(column).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        summary=lambda order: F.max(column),
        carry=lambda summary_col, carry_window: F.max(summary_col).over(
            _preceding_frame(carry_window)
        ),
        combine=lambda local, carried, window: greatest(local, carried),
    )


def running_sketch_scan(column: str, precision_bits: int) -> Scan:
    """Return a scan for the cumulative HyperLogLog sketch, including the current row."""
    sketch = hll_sketch_agg(column, precision_bits)
    return Scan(
        local=lambda window: sketch.over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        summary=lambda order: sketch,
        carry=lambda summary_col, carry_window: when(
            lag(summary_col).over(carry_window).isNotNull(),
            hll_union_agg(summary_col).over(_preceding_frame(carry_window)),
        ),
        combine=lambda local, carried, window: coalesce(
            hll_union(local, carried), local
        ),
    )


def _end(column: str, window_fn: Callable, agg_fn: Callable) -> Scan:
    return Scan(
        local=lambda window: window_fn(column).over(_unbounded_frame(window)),
        summary=lambda order: agg_fn(column, order),
        carry=lambda summary_col, carry_window: window_fn(summary_col).over(
            _unbounded_frame(carry_window)
        ),
        combine=_use_carried_value,
    )


def first(column: str) -> Scan:
    """Return a scan for the value in the group's first row."""
    return _end(column, F.first, min_by)


def last(column: str) -> Scan:
    """Return a scan for the value in the group's last row."""
    return _end(column, F.last, max_by)


def _adjacent_row_scan(column: str, offset_fn: Callable, agg_fn: Callable) -> Scan:
    return Scan(
        local=lambda window: offset_fn(column).over(window),
        summary=lambda order: agg_fn(column, order),
        carry=lambda summary_col, carry_window: offset_fn(summary_col).over(
            carry_window
        ),
        combine=lambda local, carried, window: nvl2(
            offset_fn(lit(1)).over(window), local, carried
        ),
    )


def previous(column: str) -> Scan:
    """Return a scan for the value in the previous row (``lag``)."""
    return _adjacent_row_scan(column, lag, max_by)


def following(column: str) -> Scan:
    """Return a scan for the value in the next row (``lead``)."""
    return _adjacent_row_scan(column, lead, min_by)


def _nearest_non_null_scan(column: str, offset_fn_name: str, agg_fn: Callable) -> Scan:
    return Scan(
        local=lambda window: expr(f"{offset_fn_name}({column}) IGNORE NULLS").over(
            window
        ),
        summary=lambda order: agg_fn(column, when(col(column).isNotNull(), order)),
        carry=lambda summary_col, carry_window: expr(
            f"{offset_fn_name}({summary_col}) IGNORE NULLS"
        ).over(carry_window),
        combine=lambda local, carried, window: coalesce(local, carried),
    )


def previous_known(column: str) -> Scan:
    """Return a scan for the nearest non-null value before the current row."""
    return _nearest_non_null_scan(column, "lag", max_by)


def following_known(column: str) -> Scan:
    """Return a scan for the nearest non-null value after the current row."""
    return _nearest_non_null_scan(column, "lead", min_by)


def split_by_group_size(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split the rows into those whose group fits in one task and those whose group is oversized."""
    keyed_df = rows.withColumn("_key", xxhash64(*keys))
    hot_keys = materialize(
        keyed_df.groupBy("_key")
        .count()
        .where(col("count") > get_max_group_rows(rows.sparkSession))
    )
    regular_df, oversized_df = (
        lookup_join(keyed_df, hot_keys, ["_key"], how).drop("_key")
        for how in ("left_anti", "left_semi")
    )
    return regular_df, oversized_df


def in_order(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    split: bool,
    **scans: Scan,
) -> DataFrame:
    """Add one column per scan, partitioned by ``keys`` and sorted by ``order`` ascending, nulls first.

    With ``split``, groups that are too large for one task are range partitioned into slices of equal size.
    The slices are materialized because recomputing them would produce different range boundaries.
    """
    if not split:
        window = Window.partitionBy(*keys).orderBy(*order)
        return rows.withColumns(
            {name: scan.local(window) for name, scan in scans.items()}
        )
    regular_df, oversized_df = split_by_group_size(rows, keys)
    partitioned_df = oversized_df.repartitionByRange(
        get_shuffle_partitions(rows.sparkSession), *keys, *order
    )
    sliced_df = materialize(partitioned_df.withColumn("_range", spark_partition_id()))
    scanned_df = scan_in_slices(sliced_df, keys, order, col("_range"), **scans).drop(
        "_range"
    )
    return in_order(regular_df, keys, order, split=False, **scans).unionByName(
        scanned_df
    )


def scan_in_slices(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_id: Column,
    **scans: Scan,
) -> DataFrame:
    """Like :func:`in_order`, but sliced by ``slice_id``, which must be non-null and non-decreasing along ``order``."""
    rows = rows.withColumns({"_group": struct(*keys), "_slice": slice_id})
    carry_cols = {name: f"_carried_{name}" for name in scans}

    summary_df = rows.groupBy("_group", "_slice").agg(
        *(
            scan.summary(struct(*order)).alias(carry_cols[name])
            for name, scan in scans.items()
        )
    )
    carry_window = Window.partitionBy("_group").orderBy("_slice")
    carry_df = summary_df.withColumns(
        {
            carry_cols[name]: scan.carry(carry_cols[name], carry_window)
            for name, scan in scans.items()
        }
    )

    window = Window.partitionBy("_group", "_slice").orderBy(*order)
    result_exprs = {
        name: scan.combine(scan.local(window), col(carry_cols[name]), window)
        for name, scan in scans.items()
    }
    joined_df = rows.join(carry_df, ["_group", "_slice"])
    return joined_df.withColumns(result_exprs).drop(
        "_group", "_slice", *carry_cols.values()
    )


def get_top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per key, with their ``rank``. Spark applies the group limit before the shuffle."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("rank", rank).where(col("rank") <= n)
