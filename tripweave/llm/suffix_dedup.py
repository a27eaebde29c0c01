"""Exact substring deduplication using a sparse suffix array built by a distributed merge sort.

1. Only suffixes that start at an anchor (minimizer) are sorted. Equal windows have equal anchors at the same
   offset, so a suffix and its few preceding bytes represent all windows of that anchor. A suffix whose anchor
   occurs only once in the corpus is already unique and is not shuffled.
2. Each block sorts and deduplicates its suffixes, then emits them as front-coded runs. Runs are partitioned by
   anchor hash, which co-locates suffixes with a long common prefix and avoids sampling partition boundaries.
3. Each partition merges its runs with a loser tree, producing its part of the suffix array and the longest common
   prefix (LCP) array. Equal windows form intervals in these arrays, and a window is removed from all but the first
   document of its interval. Matches are always compared byte for byte; hashes only determine partitioning.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from tripweave.llm.blocks import (
    BLOCK_BYTES,
    SPANS_TYPE,
    DocumentBlock,
    PartitionedCorpus,
    ReceivedMessages,
    ApproxKeyCounter,
    pack_messages,
    build_spans_column,
)
from tripweave.llm.kernels.arrays import (
    expand_spans,
    search_sorted_keys,
    merge_spans,
    lengths_to_offsets,
    outside_spans_mask,
    run_start_mask,
)
from tripweave.llm.kernels.lcp_merge import (
    common_prefix_lengths,
    slice_rows,
    front_encode,
    merge_runs,
)
from tripweave.llm.kernels.texts import (
    Minimizers,
    PackedTexts,
    find_minimizers,
    positions_to_rows,
)

_SUFFIXES_PER_SORT = 1 << 18

# Within a block, a suffix is identified by its *origin*: the start offset of its first window.
_RUNS_SCHEMA = (
    "to int, sender bigint, origins array<int>, ranks array<bigint>, shared array<smallint>, "
    "lengths array<smallint>, tails binary, reaches array<smallint>, before binary"
)
_MATCHES_SCHEMA = "to int, sender bigint, origins array<int>, skips array<smallint>, widths array<smallint>"
# Locally deduplicated suffixes, routed back to their own block: each byte span and the origin whose match it reuses.
_COLLAPSED_SCHEMA = "starts array<int>, ends array<int>, like array<int>"
_FULLY_DUPLICATED = -1

_RESULT_SCHEMA = (
    f"doc_id bigint, n_bytes bigint, n_removed bigint, spans {SPANS_TYPE}, kept binary"
)


def _argsort_rows(matrix: np.ndarray) -> np.ndarray:
    return np.argsort(
        np.ascontiguousarray(matrix).view(f"S{matrix.shape[1]}").ravel(), kind="stable"
    )


def _to_byte_columns(values: np.ndarray) -> np.ndarray:
    return values.astype(">u4").view(np.uint8).reshape(-1, 4)


def _transcode_run_bytes(runs: pa.Table, codec: Callable[[bytes], bytes]) -> pa.Table:
    """Compress or decompress the runs' binary columns, which account for most of the sort's shuffle data."""
    for name in ("tails", "before"):
        transcoded = pa.array(map(codec, runs[name].to_pylist()), pa.binary())
        runs = runs.set_column(runs.column_names.index(name), name, transcoded)
    return runs


@dataclass(frozen=True)
class _SuffixSort:
    """Stages of the distributed suffix sort for a fixed window length."""

    window: int
    hot_count: int
    counter: ApproxKeyCounter

    @property
    def anchor_width(self) -> int:
        return self.window // 2

    @property
    def reach(self) -> int:
        """Maximum number of bytes between the start of a window and its anchor."""
        return self.window - self.anchor_width

    def anchors(self, block: DocumentBlock) -> Minimizers:
        return find_minimizers(
            block.texts.data, block.texts.bounds, self.anchor_width, self.window
        )

    def sort_block(self, block: DocumentBlock, inbox: ReceivedMessages) -> pa.Table:
        anchors = self.anchors(block)
        counts = self.counter.counts(inbox, anchors.keys)
        # A hot anchor would skew one partition, so each of its windows becomes a suffix keyed by the window's hash.
        hot_anchors = anchors.take(counts > self.hot_count)
        starts = expand_spans(hot_anchors.starts, hot_anchors.ends).astype(np.int32)
        hot_windows = Minimizers(
            starts, block.texts.hashes(starts, starts + self.window), starts, starts + 1
        )
        regular_anchors = anchors.take((counts > 1) & (counts <= self.hot_count))
        suffixes = Minimizers(*map(np.concatenate, zip(regular_anchors, hot_windows)))
        suffixes = suffixes.take(np.argsort(suffixes.starts, kind="stable"))
        context_view = sliding_window_view(
            np.pad(block.texts.data, (self.reach, self.window)),
            self.reach + self.window,
        )
        messages = [
            table
            for offset in range(0, max(1, len(suffixes.starts)), _SUFFIXES_PER_SORT)
            for table in self._sorted_runs(
                block,
                context_view,
                suffixes.take(slice(offset, offset + _SUFFIXES_PER_SORT)),
            )
        ]
        return pa.concat_tables(messages, promote_options="default")

    def _sorted_runs(
        self, block: DocumentBlock, context_view: np.ndarray, suffixes: Minimizers
    ) -> tuple[pa.Table, pa.Table]:
        positions, keys, origins, window_ends = suffixes
        ends = window_ends + self.window - 1
        lengths = ends - positions
        lookbacks = positions - origins
        partition_ids = (keys % self.counter.ranges).astype(np.int64)
        context = context_view[positions]
        suffix_bytes = context[:, self.reach :] * (
            np.arange(self.window) < lengths[:, None]
        )
        left_context = context[:, self.reach - 1 :: -1] * (
            np.arange(self.reach) < lookbacks[:, None]
        )

        sort_keys = np.hstack(
            [
                _to_byte_columns(partition_ids),
                suffix_bytes,
                _to_byte_columns(lengths << 16 | lookbacks),
                left_context,
            ]
        )
        order = _argsort_rows(sort_keys)
        is_first = common_prefix_lengths(sort_keys[order]) < sort_keys.shape[1]
        unique_idx = order[is_first]
        duplicate_idx = order[~is_first]
        canonical_idx = unique_idx[np.cumsum(is_first)[~is_first] - 1]

        ranks = block.ranks[positions_to_rows(block.texts.bounds, origins)]
        prefix_lengths, tails = front_encode(
            suffix_bytes[unique_idx],
            lengths[unique_idx],
            run_start_mask(partition_ids[unique_idx]),
        )
        runs = pack_messages(
            partition_ids[unique_idx],
            block.number,
            origins=origins[unique_idx],
            ranks=ranks[unique_idx],
            shared=prefix_lengths.astype(np.int16),
            lengths=lengths[unique_idx].astype(np.int16),
            tails=tails,
            reaches=lookbacks[unique_idx].astype(np.int16),
            before=slice_rows(
                left_context[unique_idx],
                np.zeros_like(unique_idx),
                lookbacks[unique_idx],
            ),
        )
        canonical_origins = np.where(
            ranks[duplicate_idx] > ranks[canonical_idx],
            _FULLY_DUPLICATED,
            origins[canonical_idx],
        )
        destinations = np.full(len(duplicate_idx), block.number)
        collapsed = pack_messages(
            destinations,
            block.number,
            starts=origins[duplicate_idx],
            ends=ends[duplicate_idx],
            like=canonical_origins,
        )
        return (
            _transcode_run_bytes(runs, zstandard.ZstdCompressor(level=1).compress),
            collapsed,
        )

    def merge_range(self, partition_id: int, inbox: ReceivedMessages) -> pa.Table:
        """Merge one partition's runs and forward the collapsed suffixes of the block with the same id."""
        runs, collapsed = (
            inbox.messages.filter(inbox.messages[name].is_valid())
            for name in ("origins", "like")
        )
        matches = self._merge(
            partition_id,
            ReceivedMessages(
                _transcode_run_bytes(runs, zstandard.ZstdDecompressor().decompress)
            ),
        )
        collapsed = collapsed.select(["to", "sender", "starts", "ends", "like"])
        return pa.concat_tables([matches, collapsed], promote_options="default")

    def _merge(self, partition_id: int, inbox: ReceivedMessages) -> pa.Table:
        prefix_lengths, lengths, lookbacks, ranks = map(
            inbox.items, ("shared", "lengths", "reaches", "ranks")
        )
        tails = (
            PackedTexts(
                PackedTexts.of(inbox.messages["tails"]).data,
                lengths_to_offsets(lengths - prefix_lengths),
            )
            .to_arrow()
            .to_pylist()
        )
        merged = merge_runs(
            prefix_lengths.tolist(),
            tails,
            lengths_to_offsets(inbox.sizes("ranks")).tolist(),
        )
        suffix_array, lcp = np.fromiter(merged, np.dtype((np.int64, 2)), len(ranks)).T

        left_context = np.zeros((len(ranks), self.reach), np.uint8)
        left_context[np.arange(self.reach) < lookbacks[:, None]] = PackedTexts.of(
            inbox.messages["before"]
        ).data
        left_context, lengths, lookbacks, ranks = (
            column[suffix_array] for column in (left_context, lengths, lookbacks, ranks)
        )
        min_shift, max_shift = self._repeated_shifts(
            lcp, left_context, lengths, lookbacks, ranks
        )

        matched = max_shift >= 0
        return pack_messages(
            inbox.senders("ranks")[suffix_array[matched]],
            partition_id,
            origins=inbox.items("origins")[suffix_array[matched]],
            skips=(lookbacks - max_shift)[matched],
            widths=(max_shift - min_shift + self.window)[matched],
        )

    def _repeated_shifts(
        self,
        lcp: np.ndarray,
        left_context: np.ndarray,
        lengths: np.ndarray,
        lookbacks: np.ndarray,
        ranks: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's min and max shift whose window also occurs in an earlier document, or -1 if none.

        Windows that start ``shift`` bytes before their suffixes are equal if the suffixes share the rest of the
        window and the ``shift`` preceding bytes match.
        """
        count = len(ranks)
        left_order = _argsort_rows(left_context)
        left_lcp = common_prefix_lengths(left_context[left_order])
        inverse_left_order = np.argsort(left_order)
        min_shift, max_shift = np.full((2, count), -1, np.int16)
        for shift in range(self.reach + 1):
            windows = np.flatnonzero(
                (lookbacks >= shift) & (lengths >= self.window - shift)
            )
            suffix_interval = np.cumsum(lcp < self.window - shift)[windows]
            left_interval = np.cumsum(left_lcp < shift)[inverse_left_order[windows]]
            group_keys, group_ids = np.unique(
                suffix_interval * (count + 1) + left_interval, return_inverse=True
            )
            min_rank = np.full(len(group_keys), np.iinfo(np.int64).max)
            np.minimum.at(min_rank, group_ids, ranks[windows])
            duplicates = windows[ranks[windows] > min_rank[group_ids]]
            min_shift[duplicates[max_shift[duplicates] < 0]] = shift
            max_shift[duplicates] = shift
        return min_shift, max_shift


def _remove_matched_spans(block: DocumentBlock, inbox: ReceivedMessages) -> pa.Table:
    order = np.argsort(inbox.items("origins"))
    origins, skips, widths = (
        inbox.items(name)[order] for name in ("origins", "skips", "widths")
    )
    collapsed_starts, collapsed_ends, canonical_origins = map(
        inbox.items, ("starts", "ends", "like")
    )
    collapsed_idx, match_idx = search_sorted_keys(origins, canonical_origins)
    is_full_duplicate = canonical_origins == _FULLY_DUPLICATED
    starts = np.concatenate(
        [
            origins + skips,
            collapsed_starts[collapsed_idx] + skips[match_idx],
            collapsed_starts[is_full_duplicate],
        ]
    )
    ends = starts + np.concatenate(
        [
            widths,
            widths[match_idx],
            (collapsed_ends - collapsed_starts)[is_full_duplicate],
        ]
    )

    data, bounds = block.texts
    rows, starts, ends = merge_spans(positions_to_rows(bounds, starts), starts, ends)
    sizes = np.diff(bounds)
    n_removed = np.bincount(rows, ends - starts, len(sizes)).astype(np.int64)
    deduped_texts = PackedTexts(
        data[outside_spans_mask(len(data), starts, ends)],
        lengths_to_offsets(sizes - n_removed),
    )
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_bytes": sizes,
            "n_removed": n_removed,
            "spans": build_spans_column(bounds, rows, starts, ends),
            "kept": deduped_texts.to_arrow().cast(pa.binary()),
        }
    )


def remove_repeated_bytes(
    documents: DataFrame,
    min_bytes: int = 50,
    *,
    block_bytes: int = BLOCK_BYTES,
    hot_count: int = 50_000,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that also occurs in a document with a smaller ``doc_id``.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed ``spans`` as
    half-open offsets into the UTF-8 text, and the remaining bytes in ``kept``. That column is binary because a
    span boundary may split a character. Matches never cross document boundaries and are computed on the original
    input, not on the deduplicated text.

    Null text is treated as empty, and text shorter than ``min_bytes`` is unchanged. Rows with the same id are not
    deduplicated against each other, null ids sort last, and other columns are ignored. Each task holds about
    ``block_bytes`` of text plus the longest document. Anchors that occur more than ``hot_count`` times are spread
    across all partitions to avoid skew. Neither setting affects the result. Empty input returns an empty result.
    """
    if not 2 <= min_bytes <= 1000:
        raise ValueError("min_bytes must be between 2 and 1000")
    corpus = PartitionedCorpus.of(documents, block_bytes)
    sorter = _SuffixSort(min_bytes, hot_count, ApproxKeyCounter(corpus.count))
    counts = sorter.counter.count(corpus, lambda block: sorter.anchors(block).keys)
    runs = corpus.map_with(
        counts, sorter.sort_block, f"{_RUNS_SCHEMA}, {_COLLAPSED_SCHEMA}"
    )
    matches = corpus.reduce(
        runs, sorter.merge_range, f"{_MATCHES_SCHEMA}, {_COLLAPSED_SCHEMA}"
    )
    return corpus.map_with(matches, _remove_matched_spans, _RESULT_SCHEMA)
