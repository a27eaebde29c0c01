"""Benchmark decontamination: detect training documents that contain test items.

Test items are stored in a BM25 index, and every passage of every document is run as a query against it. Passages
overlap by 50%, and longer items are indexed in chunks of half a passage, so a copied chunk is always fully contained
in some passage. Each retrieved candidate is then verified by the n-gram overlap of its question and answer with the
text around the passage.

Index terms are word bigrams, or character bigrams for scripts without spaces. Unrelated texts share so few bigrams
that the threshold can be low enough for any short verbatim match to retrieve its item.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    inline,
    length,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    sort_array,
    struct,
    substr,
    when,
    xxhash64,
)

from tripweave.llm.kernels.arrays import (
    expand_spans,
    search_sorted_keys,
    lengths_to_offsets,
    window_hashes,
)
from tripweave.llm.kernels.bm25 import Bm25Index, TermStatistics
from tripweave.llm.kernels.ngram_overlap import NgramOverlap
from tripweave.llm.kernels.plain_words import tokenize_and_hash
from tripweave.llm.kernels.texts import positions_to_rows, full_window_mask
from tripweave.llm.rows import (
    map_texts,
    row_key,
    sanitize_utf8,
    merge_result_columns,
    exclude_rows,
)
from tripweave.llm.workers import prepare_workers
from tripweave.scaling.joins import unskewed_join
from tripweave.scaling.scratch import materialize

_LEAK_FIELDS = {"item_id": pa.int64()} | dict.fromkeys(
    ("score", "question_overlap", "answer_overlap"), pa.float64()
)
_LEAKS_TYPE = "array<struct<item_id: bigint, score: double, question_overlap: double, answer_overlap: double>>"


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for deciding whether a document contains a test item."""

    # Passage length in words.
    passage_words: int = 128
    # Retrieval threshold as a fraction of the item's BM25 self-score. The score of any ``run_words`` run also suffices.
    min_score: float = 0.3
    # N-gram size. An item's word is matched if it is part of an n-gram that also occurs in the document.
    ngram_words: int = 4
    # Minimum fraction of an item's words (question and answer combined) that must match.
    min_overlap: float = 0.5
    # Minimum number of matched words, so that common phrases are not flagged. Shorter items must match in full.
    min_words: int = 13
    # Matched fraction of the question or the answer alone that counts as a leak, regardless of the other's length.
    min_field_overlap: float = 0.8
    # Number of matched words that counts as a leak regardless of item length.
    excerpt_words: int = 64
    # Number of consecutive matched words (question and answer combined) that counts as a leak.
    run_words: int = 13

    def __post_init__(self) -> None:
        if not 1 < self.run_words <= self.passage_words // 2:
            raise ValueError("run_words must be between 2 and half of passage_words")

    def is_met(self, match_counts: np.ndarray, field_lengths: np.ndarray) -> np.ndarray:
        """Return a mask of the rows whose matched question and answer word counts reach a leak threshold."""
        total = field_lengths.sum(axis=1)
        item_threshold = np.minimum(self.min_overlap * total, self.excerpt_words).clip(
            np.minimum(self.min_words, total)
        )
        field_thresholds = np.maximum(
            self.min_field_overlap * field_lengths, self.min_words
        )
        return (match_counts.sum(axis=1) >= item_threshold) | (
            match_counts >= field_thresholds
        ).any(axis=1)


def split_questions_and_answers(items: DataFrame) -> DataFrame:
    """Split each item's ``text`` into an ``answer`` (the last sentence or line) and a ``question`` (the rest).

    A single sentence becomes a question with an empty answer.
    """
    text = sanitize_utf8()
    question = regexp_extract(text, r"(?s)^(.*[.?!\n])(?=\s*\S)(?:(?<=\n)|(?=\s))", 1)
    question = when(question == "", text).otherwise(question)
    return items.select(
        "item_id",
        question.alias("question"),
        substr(text, length(question) + 1).alias("answer"),
    )


def _hash_item_fields(
    items: pa.Table | pa.RecordBatch,
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the word hashes of each item's question and answer."""
    columns = (tokenize_and_hash(items[name]) for name in ("question", "answer"))
    return list(zip(*(np.split(words, offsets)[1:-1] for words, offsets in columns)))


def _entries(fields: Sequence[np.ndarray], rule: LeakRule) -> Iterator[np.ndarray]:
    """Yield the index terms of each chunk of an item. Chunks overlap so that every run fits entirely in one.

    Fields are chunked separately if each is long enough to be a leak on its own. A one-word item yields a unigram.
    """
    words = np.concatenate(fields)
    overlap = rule.run_words - 1
    boundaries = (
        (0, len(fields[0]), len(words))
        if min(map(len, fields)) >= rule.min_words
        else (0, len(words))
    )
    for lo, hi in pairwise(boundaries):
        split_points = np.linspace(
            lo, hi, ceil((hi - lo) / (rule.passage_words // 2 - overlap)) + 1, dtype=int
        )
        chunks = (words[start : end + overlap] for start, end in pairwise(split_points))
        yield from (window_hashes(chunk, 2) for chunk in chunks if len(chunk) > 1)
    if len(words) == 1:
        yield words


def _build_term_statistics_lookup(
    items: DataFrame, rule: LeakRule
) -> Callable[[int], TermStatistics]:
    """Compute term statistics over all items and return a function that fetches them for one ``index`` shard."""

    def build_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_type = pa.struct(
            {"index": pa.int64(), "length": pa.int64(), "terms": pa.list_(pa.int64())}
        )
        for batch in batches:
            rows = [
                (shard_id, len(terms), np.unique(terms).view(np.int64))
                for shard_id, fields in zip(
                    batch["index"].to_pylist(), _hash_item_fields(batch)
                )
                for terms in _entries(fields, rule)
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    prepare_workers(items.sparkSession)
    entries = materialize(
        items.mapInArrow(
            build_entries, "index bigint, length bigint, terms array<bigint>"
        )
    )
    global_stats = entries.agg(count("*"), avg("length")).first()
    by_term = entries.select("index", explode("terms").alias("term")).groupBy("term")
    doc_freqs = materialize(
        by_term.agg(count("*").alias("holding"), collect_set("index").alias("by"))
    )

    def get_statistics(shard_id: int) -> TermStatistics:
        freqs = doc_freqs.where(array_contains("by", shard_id)).drop("by").toArrow()
        return TermStatistics(
            *global_stats,
            freqs["holding"].to_numpy()[
                np.argsort(freqs["term"].to_numpy().view(np.uint64))
            ]
        )

    return get_statistics


class _ItemIndex:
    """Search index over one shard of the test items."""

    def __init__(
        self, items: pa.Table, rule: LeakRule, statistics: TermStatistics | None
    ):
        self._rule = rule
        self._item_ids = items["item_id"].to_pylist()
        item_fields = _hash_item_fields(items)
        chunks = [
            (item, terms)
            for item, fields in enumerate(item_fields)
            for terms in _entries(fields, rule)
        ]
        self._index = None
        if chunks:
            self._item_of = np.array([item for item, _ in chunks])
            self._index = Bm25Index(
                [terms for _, terms in chunks],
                rule.min_score,
                rule.run_words - 1,
                statistics,
            )
            self._sizes = np.array([list(map(len, fields)) for fields in item_fields])
            self._overlap = NgramOverlap(
                [field for fields in item_fields for field in fields], rule.ngram_words
            )
            self._runs = NgramOverlap(
                list(map(np.concatenate, item_fields)), rule.run_words
            )

    def _retrieve(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Query the index with every passage and return each hit's text row, passage start, item and score."""
        stride = self._rule.passage_words // 2
        n_passages = np.maximum((np.diff(offsets) - 1) // stride, 1)
        passage_offsets = lengths_to_offsets(n_passages)
        bigram_starts = np.flatnonzero(full_window_mask(offsets, 2))
        unigram_starts = offsets[:-1][np.diff(offsets) == 1]
        hashes = np.concatenate(
            [window_hashes(words, 2)[bigram_starts], words[unigram_starts]]
        )
        matches, terms = search_sorted_keys(self._index.vocabulary, hashes)
        positions = np.concatenate([bigram_starts, unigram_starts])[matches]
        rows = positions_to_rows(offsets, positions)
        stride_idx = (positions - offsets[rows]) // stride
        passages = np.concatenate(
            [
                passage_offsets[rows]
                + np.clip(stride_idx - lag, 0, n_passages[rows] - 1)
                for lag in (0, 1)
            ]
        )
        passages, chunks, scores = self._index.search(passages, np.tile(terms, 2))
        rows = positions_to_rows(passage_offsets, passages)
        return (
            rows,
            offsets[rows] + (passages - passage_offsets[rows]) * stride,
            self._item_of[chunks],
            scores,
        )

    def _verified(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, float, list[float]]]:
        """Return each verified leak's row, item, score, and question and answer overlap around the passage."""
        rows, passage_starts, items, scores = self._retrieve(words, offsets)
        field_lengths = self._sizes[items]
        starts = np.maximum(offsets[rows], passage_starts - field_lengths.sum(axis=1))
        ends = np.minimum(
            offsets[rows + 1],
            passage_starts + self._rule.passage_words + field_lengths.sum(axis=1),
        )
        field_ids = expand_spans(2 * items, 2 * items + 2)
        match_counts = self._overlap.words_found(
            field_ids, words, starts.repeat(2), ends.repeat(2)
        ).reshape(-1, 2)
        has_verbatim_run = (
            self._runs.words_found(items, words, starts, ends) >= self._rule.run_words
        )
        is_leak = has_verbatim_run | self._rule.is_met(match_counts, field_lengths)
        return zip(
            *(
                column[is_leak].tolist()
                for column in (
                    rows,
                    items,
                    scores,
                    match_counts / np.maximum(field_lengths, 1),
                )
            )
        )

    def leaks(self, texts: pa.Array) -> pa.Array:
        """Return the verified items for each text, with the metrics of each item's highest-scoring passage."""
        best_matches: list[dict[int, tuple[float, ...]]] = [
            {} for _ in range(len(texts))
        ]
        for row, item, score, overlaps in (
            self._verified(*tokenize_and_hash(texts)) if self._index else ()
        ):
            best_matches[row][item] = max(
                best_matches[row].get(item, ()), (round(score, 9), *overlaps)
            )
        rows = [
            [(self._item_ids[item], *metrics) for item, metrics in matches.items()]
            for matches in best_matches
        ]
        return pa.array(rows, pa.list_(pa.struct(_LEAK_FIELDS)))


def find_leaks(
    documents: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    *,
    index_bytes: int = 8 << 20
) -> DataFrame:
    """Return one row per document row and matched test item, with the BM25 ``score`` and both overlap ratios.

    ``items`` must have ``item_id``, ``question`` and ``answer`` columns. The index is sharded into about
    ``index_bytes`` of item text per shard to bound the broadcast size, and each shard scans the documents once.
    Term weights are computed over all items, so neither leaks nor scores depend on ``index_bytes``.
    """
    spark = documents.sparkSession
    fields = [sanitize_utf8(name).alias(name) for name in ("question", "answer")]
    items = items.select(col("item_id").cast("long"), *fields)
    total_bytes = (
        items.agg(
            F.sum(octet_length("question") + octet_length("answer") + 16)
        ).first()[0]
        or 1
    )
    n_shards = ceil(total_bytes / index_bytes)
    items = items.distinct().withColumn(
        "index", pmod(xxhash64(*items.columns), lit(n_shards))
    )
    get_statistics = (
        _build_term_statistics_lookup(items, rule) if n_shards > 1 else lambda _: None
    )

    def search_shard(shard_id: int) -> DataFrame:
        shard_items = (
            items.where(col("index") == shard_id)
            .toArrow()
            .sort_by([(name, "ascending") for name in items.columns])
        )
        broadcast_index = spark.sparkContext.broadcast(
            _ItemIndex(shard_items, rule, get_statistics(shard_id))
        )
        matches = map_texts(
            spark,
            sanitize_utf8(),
            lambda texts: broadcast_index.value.leaks(texts),
            _LEAKS_TYPE,
        )
        leaks = materialize(documents.select("doc_id", row_key(), inline(matches)))
        broadcast_index.unpersist()
        return leaks

    return reduce(DataFrame.unionByName, map(search_shard, range(n_shards)))


def flag_contaminated(
    documents: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Add a ``contaminated`` flag and a ``leaks`` array of :func:`find_leaks` results, sorted by item.

    Matching ignores case and punctuation. Texts are never truncated, and null or empty texts are not flagged.
    A null question or answer is treated as empty, and duplicate items count once. Short items must match in full,
    and a single-word item must match the entire text. Identical rows get identical results, and other columns are
    preserved. Empty input returns an empty result, and no documents are flagged if ``items`` is empty.
    """
    leak = struct(*_LEAK_FIELDS)
    leaks = (
        find_leaks(documents, items, rule)
        .groupBy("row_key")
        .agg(sort_array(collect_set(leak)).alias("found"))
    )
    joined = unskewed_join(
        documents.select(row_key(), struct("*").alias("row")),
        leaks,
        ["row_key"],
        "left",
    )
    result_columns = {
        "contaminated": col("found").isNotNull(),
        "leaks": coalesce("found", array()),
    }
    return merge_result_columns(joined.withColumns(result_columns), *result_columns)


def drop_contaminated(
    documents: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop the documents that :func:`flag_contaminated` would flag, preserving the input schema."""
    return exclude_rows(documents, find_leaks(documents, items, rule))
