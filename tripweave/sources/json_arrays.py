"""Split files that each contain one JSON array into smaller arrays, so that a single file can be parsed in parallel.

A task that starts mid-file does not know whether it is inside a string, or its nesting depth. It therefore first
summarizes its split for both cases: starting outside a string and starting inside one. Prefix sums over the summaries
give each split's actual state, which identifies the commas between top-level elements. File contents are not shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    get,
    lead,
    lit,
    ltrim,
    sequence,
    when,
)

from tripweave.scaling.scratch import materialize
from tripweave.scaling.shipping import ship_package
from tripweave.scaling.sizing import get_shuffle_partitions
from tripweave.sources.task_files import Folder

SPLIT_BYTES = 2 << 20

# A split's net depth change, the minimum depth of its commas, and the count and first offset of commas at that depth.
_SPLIT_SUMMARY_TYPE = pa.struct(
    dict.fromkeys(("depth_change", "lowest", "commas", "first_comma"), pa.int64())
)
_SPLIT_SUMMARIES_DDL = "array<struct<depth_change: bigint, lowest: bigint, commas: bigint, first_comma: bigint>>"

_DEPTH_DELTAS = np.isin(np.arange(256), list(b"[{")).astype(np.int8) - np.isin(
    np.arange(256), list(b"]}")
)
_IS_STRUCTURAL = np.isin(np.arange(256), list(b'[]{}",'))
_LOOK_BACK_BYTES = 256


def _open_file(uri: str) -> pa.NativeFile:
    folder, _, name = uri.rpartition("/")
    return Folder(folder).open(name)


def _is_escaped(file: pa.NativeFile, offset: int) -> bool:
    """Return whether ``offset`` is immediately preceded by an odd number of backslashes."""
    start = offset
    while start:
        size = min(start, _LOOK_BACK_BYTES)
        stripped_length = len(file.read_at(size, start - size).rstrip(b"\\"))
        start -= size - stripped_length
        if stripped_length:
            break
    return (offset - start) % 2 == 1


def _summarize_split(
    file: pa.NativeFile, start: int, size: int
) -> tuple[int, list[tuple]]:
    """Return a split's quote count and two ``_SPLIT_SUMMARY_TYPE`` values: starting outside and inside a string."""
    escape_prefix = b"\\" * _is_escaped(file, start)
    masked_bytes = (
        (escape_prefix + file.read_at(size, start))
        .replace(b"\\\\", b"  ")
        .replace(b'\\"', b"  ")
    )
    content = np.frombuffer(masked_bytes, np.uint8)[len(escape_prefix) :]
    offsets = np.flatnonzero(_IS_STRUCTURAL[content])
    tokens = content[offsets]
    in_string = np.cumsum(tokens == ord('"')) % 2 == 1
    summaries = []
    for token_mask in (~in_string, in_string):
        depth_deltas = _DEPTH_DELTAS[tokens] * token_mask
        comma_indices = np.flatnonzero(token_mask & (tokens == ord(",")))
        depths = np.cumsum(depth_deltas)[comma_indices]
        min_depth = depths.min(initial=size)
        comma_offsets = offsets[comma_indices[depths == min_depth]]
        summaries.append(
            (
                depth_deltas.sum(),
                min_depth,
                len(comma_offsets),
                start + comma_offsets[0] if len(comma_offsets) else None,
            )
        )
    return np.count_nonzero(tokens == ord('"')), summaries


def _find_split_points(files_df: DataFrame, split_bytes: int) -> DataFrame:
    """For each split with top-level commas, return their count and the offset of the first one as ``start``."""

    def summarize_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, split in enumerate(batch.to_pylist()):
                with _open_file(split["file"]) as file:
                    quote_count, summaries = _summarize_split(
                        file, split["start"], split_bytes
                    )
                output_batch = batch.slice(index, 1).append_column(
                    "quotes", pa.array([quote_count], pa.int64())
                )
                yield output_batch.append_column(
                    "outlines", pa.array([summaries], pa.list_(_SPLIT_SUMMARY_TYPE))
                )

    def sum_preceding(column: str) -> Column:
        return F.sum(column).over(Window.partitionBy("file").orderBy("start")) - col(
            column
        )

    start_offsets = explode(sequence(lit(0), col("length") - 1, lit(split_bytes)))
    splits_df = files_df.withColumn("start", start_offsets).repartition(
        get_shuffle_partitions(files_df.sparkSession), "file", "start"
    )
    return (
        splits_df.mapInArrow(
            summarize_splits,
            f"{splits_df.schema.toDDL()}, quotes bigint, outlines {_SPLIT_SUMMARIES_DDL}",
        )
        .withColumn(
            "outline", get("outlines", (sum_preceding("quotes") % 2).cast("int"))
        )
        .withColumn(
            "depth", sum_preceding("outline.depth_change") + col("outline.lowest")
        )
        .where((col("depth") == 1) & (col("outline.commas") > 0))
        .select(
            "file",
            "length",
            col("outline.first_comma").alias("start"),
            "outline.commas",
        )
    )


def _read_byte_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read each chunk's byte range, replacing the commas at its boundaries with brackets."""
    for batch in batches:
        for index, chunk in enumerate(batch.to_pylist()):
            start, end = chunk["start"], chunk["end"]
            with _open_file(chunk["file"]) as file:
                content = file.read_at(end - start, start)
            body = (b"[" + content[1:] if start else content) + (
                b"]" if end < chunk["length"] else b""
            )
            yield batch.slice(index, 1).append_column(
                "body", pa.array([body], pa.binary())
            )


def _read_split_chunks(files_df: DataFrame, split_bytes: int) -> DataFrame:
    spark = files_df.sparkSession
    ship_package(spark)
    # The chunk before the first split point has one element, and each top-level comma starts another element.
    starts_df = files_df.withColumns({"start": lit(0), "commas": lit(1)}).unionByName(
        _find_split_points(files_df, split_bytes)
    )
    file_window = Window.partitionBy("file").orderBy("start")
    commas = col("commas")
    bounds_df = starts_df.withColumn(
        "end", coalesce(lead("start").over(file_window), "length")
    )
    is_partial = col("end") - col("start") < col("length")
    chunks_df = bounds_df.withColumns(
        {
            "before": F.sum(commas).over(file_window) - commas,
            "elements": when(is_partial, commas),
        }
    )
    ranges_df = materialize(chunks_df).repartition(
        get_shuffle_partitions(spark), "file", "start"
    )
    return ranges_df.mapInArrow(
        _read_byte_ranges, f"{ranges_df.schema.toDDL()}, body binary"
    )


def read_array_chunks(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read each ``file`` under ``path`` as one or more arrays of about ``split_bytes``, split at element boundaries.

    Each chunk has its JSON text in ``body``, the number of preceding elements in ``before``, and its expected element
    count in ``elements``, which is null for an unsplit file. A file is well-formed if and only if all its chunks are
    well-formed and have the expected count.
    """
    files_df = (
        spark.read.format("binaryFile")
        .load(path)
        .withColumn("file", col("_metadata.file_path"))
    )
    is_large = col("length") > split_bytes
    chunks_df = files_df.where(~is_large).selectExpr(
        "file", "content AS body", "0L AS before", "bigint(NULL) AS elements"
    )
    large_files_df = files_df.where(is_large).select("file", "length")
    if not large_files_df.isEmpty():
        chunks_df = chunks_df.union(
            _read_split_chunks(large_files_df, split_bytes).select(*chunks_df.columns)
        )
    return chunks_df.withColumn(
        "body", ltrim(col("body").cast("string"), lit("\N{BYTE ORDER MARK}"))
    )
