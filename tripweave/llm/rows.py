"""Helpers for keying, deduplicating and ranking document rows, and for applying Python UDFs to their text."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    shiftright,
    struct,
    xxhash64,
)

from tripweave.llm.kernels.texts import iter_text_chunks
from tripweave.llm.workers import prepare_workers
from tripweave.scaling.joins import unskewed_join
from tripweave.scaling.ordering import scan_in_slices, running_total, get_top_n_per_key
from tripweave.scaling.scratch import materialize
from tripweave.scaling.sizing import get_shuffle_partitions


def row_key() -> Column:
    """Build a compact document key that also works when ``doc_id`` is null or shared by different texts."""
    return struct(
        col("doc_id").alias("doc_id"), xxhash64("text").alias("text_hash")
    ).alias("row_key")


def exclude_rows(documents: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Return the documents whose :func:`row_key` is not in ``excluded_keys``, preserving all columns."""
    keyed = documents.select(row_key(), struct("*").alias("row"))
    return unskewed_join(
        keyed, excluded_keys.select("row_key"), ["row_key"], "left_anti"
    ).select("row.*")


def keep_first_per_group(documents: DataFrame, assignments: DataFrame) -> DataFrame:
    """Keep one document per group, given each row's :func:`row_key` and its group's canonical key in ``first``.

    Rows with the same id and text are deduplicated, using a hash of their other columns as the tiebreaker.
    """
    key_counts = assignments.groupBy(
        "row_key", (col("row_key") == col("first")).alias("stays")
    ).count()
    duplicate_keys = materialize(key_counts.where(~col("stays") | (col("count") > 1)))
    canonical_docs = exclude_rows(documents, duplicate_keys.where("NOT stays"))
    if duplicate_keys.where("stays").isEmpty():
        return canonical_docs
    keyed = canonical_docs.select(row_key(), struct("*").alias("row"))
    tiebreaker = xxhash64(col("row").dropFields("text").cast("string"))
    return get_top_n_per_key(keyed, ["row_key"], [tiebreaker], 1).select("row.*")


def merge_result_columns(rows: DataFrame, *result_columns: str) -> DataFrame:
    """Unpack the input columns from the ``row`` struct and append ``result_columns``, which win on a name conflict."""
    input_columns = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in result_columns
    ]
    return rows.select(
        *(col("row")[name].alias(name) for name in input_columns), *result_columns
    )


def rank_in_hash_order(
    rows: DataFrame,
    keys: Sequence[str],
    sort_hash: Column,
    priority: Column | None = None,
    size: Column | None = None,
) -> DataFrame:
    """Add ``place``, each row's 1-based rank within its key, ordered by ``priority`` and then the 64-bit ``sort_hash``.

    With ``size``, ``place`` is the inclusive running total of sizes. The hash's leading bits split each group into even
    slices, combined by a two-level prefix sum, so no single task has to hold a whole group or all its slice totals.
    """
    prefix_bits = get_shuffle_partitions(rows.sparkSession).bit_length()
    priority, size = (
        lit(1) if column is None else column for column in (priority, size)
    )
    sliced = rows.withColumns(
        {
            "_key": struct(*keys),
            "_first": priority,
            "_top": shiftright(sort_hash, 64 - prefix_bits),
        }
    )
    slice_keys = ["_key", "_first", "_top"]
    slice_totals = sliced.groupBy(*slice_keys).agg(F.sum(size).alias("_total"))
    coarse_slice = struct("_first", shiftright("_top", prefix_bits // 2).alias("_top"))
    prefix_sums = scan_in_slices(
        slice_totals,
        ["_key"],
        ["_first", "_top"],
        coarse_slice,
        _through=running_total("_total"),
    )
    local_sum = F.sum(size).over(
        Window.partitionBy(*slice_keys)
        .orderBy(sort_hash)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    ranked = sliced.join(prefix_sums, slice_keys).withColumn(
        "place", col("_through") - col("_total") + local_sum
    )
    return ranked.drop(*slice_keys, "_total", "_through")


def map_texts(
    spark: SparkSession,
    texts: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
) -> Column:
    """Apply ``func`` as an Arrow UDF of type ``return_type``, passing it small chunks of complete texts."""
    prepare_workers(spark)

    def process_batch(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in iter_text_chunks(batch)])

    return arrow_udf(process_batch, return_type)(texts)


def text_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(column).cast("binary"), lit(b""))


def sanitize_utf8(column: str = "text") -> Column:
    """Replace invalid UTF-8 bytes with U+FFFD and null with an empty string, so Python can decode the text."""
    return coalesce(make_valid_utf8(column), lit(""))
