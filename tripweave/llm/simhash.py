"""Near-duplicate detection using the Hamming distance between SimHash fingerprints (Charikar 2002).

Identical fingerprints are deduplicated first, so a group of copies costs one row. The distinct fingerprints are
bucketed as in Manku, Jain and Das Sarma (2007): when the bits are split into blocks, two fingerprints within the
Hamming radius differ in at most ``radius`` blocks. Within a bucket, distances are computed on bit planes. Each task
emits only a spanning forest of its edges, never all pairs.
"""

from itertools import batched, combinations, repeat
from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from xxhash import xxh64_digest

from tripweave.llm.kernels.arrays import build_star_edges
from tripweave.llm.kernels.bit_slices import FINGERPRINT_BITS, find_near_pairs
from tripweave.llm.rows import map_texts, keep_first_per_group, row_key, text_bytes
from tripweave.operators.graphs import connected_components
from tripweave.scaling.joins import unskewed_join, lookup_join
from tripweave.scaling.scratch import materialize
from tripweave.scaling.sizing import get_max_group_rows, get_shuffle_partitions

SEED = 42

_SHINGLE_BATCH_SIZE = 1 << 15
_TARGET_BUCKET_ROWS = 1024
_MAX_TABLES = 64


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    n_shingles = 0
    for digests in batched(
        map(xxh64_digest, map(b" ".join, shingles), repeat(SEED)), _SHINGLE_BATCH_SIZE
    ):
        bit_counts += (
            np.unpackbits(np.frombuffer(b"".join(digests), np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(0, np.uint16)
        )
        n_shingles += len(digests)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def fingerprint(spark: SparkSession, shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash of ``text`` as a bigint.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Shingles are built after lowercasing
    A-Z and are not deduplicated. A text with fewer than ``shingle_words`` words forms a single shingle, and a null
    text or one without words has fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(text, shingle_words) for text in texts.to_pylist()],
            pa.int64(),
        )

    return map_texts(spark, text_bytes(), compute_fingerprints, "bigint")


def bucket_masks(radius: int, n_fingerprints: int) -> list[int]:
    """Return bit masks such that any two fingerprints within the Hamming ``radius`` match under at least one.

    Larger inputs get more and wider masks to keep the buckets small.
    """
    n_blocks = radius + 1
    while (
        n_fingerprints >> (FINGERPRINT_BITS * (n_blocks - radius) // n_blocks)
        > _TARGET_BUCKET_ROWS
        and comb(n_blocks + 1, radius) <= _MAX_TABLES
    ):
        n_blocks += 1
    block_subsets = combinations(range(n_blocks), n_blocks - radius)
    masks = [
        sum(1 << bit for bit in range(FINGERPRINT_BITS) if bit % n_blocks in subset)
        for subset in block_subsets
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _build_tiles(fingerprints: DataFrame, radius: int, tile_rows: int) -> DataFrame:
    """Assign fingerprints to buckets, and hash-partition the buckets into cells of bounded size.

    An oversized cell is split into slices. Each pair of slices (``low``, ``high``) is a tile processed by one task.
    """
    n_fingerprints = fingerprints.count()
    masks = bucket_masks(radius, n_fingerprints)
    n_cells = max(
        ceil(2 * n_fingerprints * len(masks) / tile_rows),
        get_shuffle_partitions(fingerprints.sparkSession),
    )
    bucket_keys = [
        xxhash64(col("fingerprint").bitwiseAND(lit(mask)), lit(mask)) for mask in masks
    ]
    bucketed = fingerprints.select(
        "fingerprint", explode(array(*bucket_keys)).alias("bucket")
    )
    bucketed = bucketed.withColumn("cell", pmod("bucket", lit(n_cells)))

    slice_counts = bucketed.groupBy("cell").agg(
        F.ceil(count("*") / tile_rows).alias("slices")
    )
    oversized_cells = materialize(slice_counts.where(col("slices") > 1))
    n_slices = coalesce("slices", lit(1))
    sliced = lookup_join(
        bucketed, oversized_cells, ["cell"], "left", spread_by=["fingerprint"]
    ).select(
        "cell",
        "bucket",
        "fingerprint",
        pmod(xxhash64("fingerprint"), n_slices).alias("own"),
        explode(sequence(lit(0), n_slices - 1)).alias("other"),
    )
    return sliced.withColumns(
        {"low": least("own", "other"), "high": greatest("own", "other")}
    ).drop("other")


def _link_tile(tile: pa.Table, radius: int) -> pa.Table:
    tile = tile.sort_by("bucket")
    columns = ("bucket", "fingerprint", "own", "low", "high")
    buckets, fingerprints, slice_ids, low, high = (
        tile[name].to_numpy() for name in columns
    )
    is_query = slice_ids == low
    is_candidate = slice_ids == high
    ends = np.searchsorted(buckets[is_candidate], buckets[is_query], "right")
    is_same_slice = low[0] == high[0]
    starts = (
        np.arange(1, len(ends) + 1)
        if is_same_slice
        else np.searchsorted(buckets[is_candidate], buckets[is_query])
    )
    members = roots = fingerprints[:0]
    for left, right in find_near_pairs(
        fingerprints[is_query], fingerprints[is_candidate], starts, ends, radius
    ):
        if len(left):
            members, roots = build_star_edges(
                np.concatenate([members, left]), np.concatenate([roots, right])
            )
    return pa.table({"src": members, "dst": roots})


def _assign_fingerprint_classes(edges: DataFrame) -> DataFrame:
    """Map each fingerprint in ``edges`` to its ``class``, the representative of its connected component.

    The representative itself may be omitted from the result.
    """
    if edges.count() > get_max_group_rows(edges.sparkSession):
        nodes = edges.select(explode(array("src", "dst")).alias("node")).distinct()
        return (
            connected_components(nodes, edges)
            .select("node", "component")
            .toDF("fingerprint", "class")
        )

    def find_components(table: pa.Table) -> pa.Table:
        return pa.table(
            list(build_star_edges(table["src"].to_numpy(), table["dst"].to_numpy())),
            ["fingerprint", "class"],
        )

    return edges.groupBy(lit(True)).applyInArrow(
        find_components, "fingerprint bigint, class bigint"
    )


def _assign_duplicate_groups(
    documents: DataFrame, shingle_words: int, max_distance: int, tile_rows: int
) -> DataFrame:
    """Return each row's ``row_key``, ``fingerprint`` and ``first``, the smallest row key in its duplicate group."""
    if shingle_words < 1 or not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(
            f"shingle_words must be positive and max_distance between 0 and {FINGERPRINT_BITS - 1}"
        )
    fingerprint_col = fingerprint(documents.sparkSession, shingle_words).alias(
        "fingerprint"
    )
    fingerprinted = materialize(documents.select(row_key(), fingerprint_col))
    nulls_last_key = struct(col("row_key.doc_id").isNull().alias("no_id"), "row_key")
    deduplicated = materialize(
        fingerprinted.groupBy("fingerprint").agg(F.min(nulls_last_key).alias("first"))
    )

    tiles = _build_tiles(deduplicated, max_distance, tile_rows).groupBy(
        "cell", "low", "high"
    )
    edges = materialize(
        tiles.applyInArrow(
            lambda tile: _link_tile(tile, max_distance), "src bigint, dst bigint"
        )
    )
    with_class = unskewed_join(
        deduplicated,
        materialize(_assign_fingerprint_classes(edges)),
        ["fingerprint"],
        "left",
    )
    with_class = with_class.withColumn("class", coalesce("class", "fingerprint"))
    min_row_keys = with_class.groupBy("class").agg(
        F.min("first")["row_key"].alias("first")
    )
    fingerprint_groups = lookup_join(with_class.drop("first"), min_row_keys, ["class"])
    return lookup_join(fingerprinted, fingerprint_groups.drop("class"), ["fingerprint"])


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    *,
    tile_rows: int = 50_000,
) -> DataFrame:
    """Return each row's ``doc_id``, :func:`fingerprint` and ``component_id``, the smallest id in its group.

    Two fingerprints match if they differ in at most ``max_distance`` bits, and groups are the connected components
    of those matches. ``tile_rows`` is the number of fingerprints on each side of a task's comparison. All matches
    are found regardless of its value.

    Texts are hashed in full, without truncation. Null and empty texts have fingerprint 0 and are matched like any
    other. Duplicate input rows each produce an output row. ``component_id`` is null only if all ids in the component
    are null. Other columns are ignored, and empty input produces an empty result.
    """
    groups = _assign_duplicate_groups(documents, shingle_words, max_distance, tile_rows)
    return groups.select(
        "row_key.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    *,
    tile_rows: int = 50_000,
) -> DataFrame:
    """Keep the row with the smallest id in each group from :func:`find_near_duplicate_groups`.

    The input columns are preserved. Ties between rows with the same id and text are broken by a hash of their
    other columns.
    """
    return keep_first_per_group(
        documents,
        _assign_duplicate_groups(documents, shingle_words, max_distance, tile_rows),
    )
