"""Corpus processing in bounded-size blocks that exchange arrays through Spark shuffles.

Duplicate detection emits several items per word of text, far too many to shuffle as individual rows. Each task
therefore batches all its items for a destination into one *message*: a row with ``to``, ``sender`` and equal-length
arrays. A block's content and order depend only on the input rows, so a retried task sends the same messages.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    some,
    xxhash64,
)

from tripweave.llm.kernels.arrays import search_sorted_keys, run_start_mask
from tripweave.llm.kernels.texts import PackedTexts
from tripweave.llm.workers import prepare_workers
from tripweave.scaling.joins import lookup_join
from tripweave.scaling.scratch import materialize
from tripweave.scaling.sizing import get_shuffle_partitions

BLOCK_BYTES = 8 << 20
SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

# Small corpora use smaller blocks, down to this size, to keep all cores busy.
_MIN_BLOCK_BYTES = 512 << 10

# Duplicate rows are split into salt buckets small enough that several fit in a block, which balances block sizes.
_SALT_BUCKETS_PER_BLOCK = 8


class DocumentBlock(NamedTuple):
    """The documents of one block in ascending rank order. The rank is the ``doc_id``, with nulls last."""

    number: int
    doc_ids: pa.ChunkedArray
    ranks: np.ndarray
    texts: PackedTexts

    @classmethod
    def of(cls, table: pa.Table) -> Self:
        """Build a block from an Arrow table, sorting its rows into a deterministic order."""
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        ranks = table["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
        return cls(
            table["block"][0].as_py(),
            table["doc_id"],
            ranks,
            PackedTexts.of(table["text"]),
        )


@dataclass(frozen=True)
class ReceivedMessages:
    """The messages received by one destination."""

    messages: pa.Table

    def items(self, column: str) -> np.ndarray:
        """Flatten an array column across all messages."""
        return pc.list_flatten(self.messages[column]).to_numpy()

    def sizes(self, column: str) -> np.ndarray:
        """Return the number of items in each message."""
        return pc.list_value_length(self.messages[column]).to_numpy()

    def senders(self, column: str) -> np.ndarray:
        """Return the sender of each item."""
        return np.repeat(self.messages["sender"].to_numpy(), self.sizes(column))


def pack_messages(
    destinations: np.ndarray, sender: int, **columns: np.ndarray | PackedTexts
) -> pa.Table:
    """Pack items into one message per destination, preserving order. ``PackedTexts`` are concatenated as bytes."""
    order = np.argsort(destinations, kind="stable")
    offsets = np.flatnonzero(np.append(run_start_mask(destinations[order]), True))

    def pack_column(column: np.ndarray | PackedTexts) -> pa.Array:
        if isinstance(column, PackedTexts):
            data, bounds = PackedTexts.of(column.to_arrow().take(order))
            return PackedTexts(data, bounds[offsets]).to_arrow().cast(pa.binary())
        return pa.ListArray.from_arrays(offsets.astype(np.int32), column[order])

    header = {
        "to": destinations[order[offsets[:-1]]].astype(np.int32),
        "sender": np.full(len(offsets) - 1, sender, np.int64),
    }
    return pa.table(
        header | {name: pack_column(column) for name, column in columns.items()}
    )


def build_spans_column(
    bounds: np.ndarray, row_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Build a ``SPANS_TYPE`` column from a block's sorted spans, making offsets relative to the start of each text."""
    spans = pa.StructArray.from_arrays(
        [starts - bounds[row_indices], ends - bounds[row_indices]], ["start", "end"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(len(bounds))).astype(np.int32), spans
    )


def _estimate_row_bytes() -> Column:
    return coalesce(octet_length("text"), lit(0)).cast("long") + 16


def _salt_skewed_keys(
    df: DataFrame, skewed_keys_df: DataFrame, bucket_bytes: int
) -> DataFrame:
    """Split duplicate rows with a skewed key into salt buckets of about ``bucket_bytes``, each with a new ``key``.

    Identical rows have no column to derive a salt from that stays deterministic across task retries. They are
    therefore aggregated to a count, split into buckets, repartitioned, and then exploded back into rows.
    """
    rows_per_bucket = greatest(floor(bucket_bytes / _estimate_row_bytes()), lit(1))
    counts_df = (
        lookup_join(df, skewed_keys_df, ["key"], "left_semi")
        .groupBy(*df.columns)
        .count()
    )
    buckets_df = counts_df.withColumn(
        "first", explode(sequence(lit(0), col("count") - 1, rows_per_bucket))
    )
    buckets_df = buckets_df.withColumn("key", xxhash64("key", "first")).repartition(
        get_shuffle_partitions(df.sparkSession), "key"
    )
    salted_df = buckets_df.withColumn(
        "copy",
        explode(sequence(lit(1), least(rows_per_bucket, col("count") - col("first")))),
    )
    return lookup_join(df, skewed_keys_df, ["key"], "left_anti").unionByName(
        salted_df.select(*df.columns)
    )


@dataclass(frozen=True)
class PartitionedCorpus:
    """A corpus hash-partitioned into ``count`` blocks, so that any source or group of duplicates is spread evenly."""

    rows: DataFrame
    count: int

    @classmethod
    def of(cls, documents_df: DataFrame, block_bytes: int = BLOCK_BYTES) -> Self:
        """Measure the corpus and partition it into blocks of about ``block_bytes``, salting any skewed keys."""
        spark = documents_df.sparkSession
        prepare_workers(spark)
        df = documents_df.select(col("doc_id").cast("long"), col("text").cast("binary"))
        df = df.withColumn("key", xxhash64("doc_id", "text"))
        key_stats_df = df.groupBy("key").agg(
            F.sum(_estimate_row_bytes()).alias("size"), F.count("*").alias("copies")
        )
        is_skewed = (col("copies") > 1) & (col("size") > block_bytes)
        total_bytes, has_skew = key_stats_df.agg(
            coalesce(F.sum("size"), lit(1)), some(is_skewed)
        ).first()
        if has_skew:
            df = _salt_skewed_keys(
                df,
                materialize(key_stats_df.where(is_skewed).select("key")),
                block_bytes // _SALT_BUCKETS_PER_BLOCK,
            )
        blocks_for_parallelism = min(
            2 * spark.sparkContext.defaultParallelism, total_bytes // _MIN_BLOCK_BYTES
        )
        num_blocks = max(ceil(total_bytes / block_bytes), blocks_for_parallelism, 2)
        return cls(
            df.select(
                "doc_id",
                "text",
                pmod("key", lit(num_blocks)).cast("int").alias("block"),
            ),
            num_blocks,
        )

    def _grouped(self, df: DataFrame, key: str) -> GroupedData:
        """Group by an integer key, assigning groups to partitions round-robin. Hashing so few keys would cause skew."""
        num_partitions = min(self.count, get_shuffle_partitions(df.sparkSession))
        return df.repartitionById(num_partitions, key).toDF(*df.columns).groupBy(key)

    def map(self, func: Callable[[DocumentBlock], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to each block."""
        return self._grouped(self.rows, "block").applyInArrow(
            lambda table: func(DocumentBlock.of(table)), schema
        )

    def map_with(
        self,
        messages_df: DataFrame,
        func: Callable[[DocumentBlock, ReceivedMessages], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup each block with the messages addressed to it and apply ``func`` to both."""
        cogrouped = self._grouped(self.rows, "block").cogroup(
            self._grouped(messages_df, "to")
        )
        return cogrouped.applyInArrow(
            lambda table, messages: func(
                DocumentBlock.of(table), ReceivedMessages(messages)
            ),
            schema,
        )

    def reduce(
        self,
        messages_df: DataFrame,
        func: Callable[[int, ReceivedMessages], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each destination's ID and messages, without joining the document texts."""
        grouped = self._grouped(messages_df, "to")
        return grouped.applyInArrow(
            lambda messages: func(
                messages["to"][0].as_py(), ReceivedMessages(messages)
            ),
            schema,
        )


_COUNTS_SCHEMA = "to int, sender bigint, tags array<int>, counts array<int>"


@dataclass(frozen=True)
class ApproxKeyCounter:
    """Approximate counter of hash keys across all blocks, shuffling only each key's range ID and low 32 bits.

    Collisions can cause overcounting but never undercounting, so a key with a count of 1 is guaranteed to be
    unique. Each block pre-aggregates its keys and sends each distinct hash only once.
    """

    ranges: int

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (((keys >> 32) % self.ranges) << 32 | (keys & 0xFFFFFFFF)).astype(
            np.int64
        )

    def count(
        self, corpus: PartitionedCorpus, key_func: Callable[[DocumentBlock], np.ndarray]
    ) -> DataFrame:
        """Return messages to each block with the counts of its duplicate keys. Read them with :meth:`counts`."""

        def emit_partial_counts(block: DocumentBlock) -> pa.Table:
            slots, counts = np.unique(self._slots(key_func(block)), return_counts=True)
            return pack_messages(
                slots >> 32,
                block.number,
                tags=slots.astype(np.int32),
                counts=counts.astype(np.int32),
            )

        def merge_counts(range_id: int, messages: ReceivedMessages) -> pa.Table:
            tags = messages.items("tags")
            _, inverse = np.unique(tags, return_inverse=True)
            totals = (
                np.bincount(inverse, messages.items("counts"))
                .clip(max=2**31 - 1)
                .astype(np.int32)[inverse]
            )
            is_duplicate = totals > 1
            return pack_messages(
                messages.senders("tags")[is_duplicate],
                range_id,
                tags=tags[is_duplicate],
                counts=totals[is_duplicate],
            )

        return corpus.reduce(
            corpus.map(emit_partial_counts, _COUNTS_SCHEMA),
            merge_counts,
            _COUNTS_SCHEMA,
        )

    def counts(self, messages: ReceivedMessages, keys: np.ndarray) -> np.ndarray:
        """Return the approximate corpus-wide count of each of a block's keys."""
        slots = messages.senders("tags") << 32 | messages.items("tags").view(np.uint32)
        order = np.argsort(slots)
        matched, positions = search_sorted_keys(slots[order], self._slots(keys))
        counts = np.ones(len(keys), np.int32)
        counts[matched] = messages.items("counts")[order[positions]]
        return counts
