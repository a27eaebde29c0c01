"""Exact top-k BM25 search using integer arithmetic and term presence masks.

Each input partition is indexed locally into *segments*, inverted indexes of a few thousand documents, so no document
text is shuffled. For each query, bitmap operations group a segment's documents by *mask*, the set of query terms
they contain. The sum of those terms' maximum scores in the segment is an upper bound on the mask's score. Masks are
evaluated in descending order of this bound, stopping once it cannot reach the current top k. Results are exact.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import ceil
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    ln,
    octet_length,
    pmod,
    xxhash64,
)

from tripweave.llm.kernels.arrays import expand_spans, lengths_to_offsets
from tripweave.llm.kernels.presence_masks import (
    DOC_INDEX_BITS,
    BitmapSearcher,
    build_postings,
    build_term_lists,
)
from tripweave.llm.rows import text_bytes
from tripweave.llm.workers import prepare_workers
from tripweave.scaling.ordering import get_top_n_per_key
from tripweave.scaling.scratch import materialize
from tripweave.scaling.sizing import get_shuffle_partitions

# Each segment stores its documents, its terms with their document frequencies (`holders`), and postings grouped by
# term: 16-bit segment-local document indices (`places`) and 8-bit term frequencies (`counts`). The few frequencies
# that overflow are stored in `large_counts`, in the same order.
_SEGMENTS_SCHEMA = (
    "doc_ids array<bigint>, lengths array<bigint>, terms array<binary>, holders array<bigint>, "
    "places binary, counts binary, large_counts binary"
)
_OVERFLOW_COUNT = 255

_HITS_SCHEMA = pa.schema(
    dict.fromkeys(("query", "item_id", "doc_id", "score"), pa.int64())
)


def _build_segment(docs: pa.Table) -> pa.RecordBatch:
    (terms, doc_freqs, doc_indices, term_freqs), lengths = build_postings(docs["text"])
    lists = {
        "doc_ids": docs["doc_id"].combine_chunks(),
        "lengths": lengths,
        "terms": terms,
        "holders": doc_freqs,
    }
    packed = {
        "places": [doc_indices.tobytes()],
        "counts": [np.minimum(term_freqs, _OVERFLOW_COUNT).astype(np.uint8).tobytes()],
        "large_counts": [
            term_freqs[term_freqs >= _OVERFLOW_COUNT].astype("<u4").tobytes()
        ],
    }
    return pa.record_batch(
        {
            name: pa.ListArray.from_arrays([0, len(arr)], arr)
            for name, arr in lists.items()
        }
        | packed
    )


def _decode_term_counts(segment: pa.StructScalar) -> np.ndarray:
    term_freqs = np.frombuffer(segment["counts"].as_buffer(), np.uint8).astype(
        np.uint32
    )
    term_freqs[term_freqs == _OVERFLOW_COUNT] = np.frombuffer(
        segment["large_counts"].as_buffer(), "<u4"
    )
    return term_freqs


def build_index(
    documents: DataFrame, *, segment_rows: int = 4096, segment_bytes: int = 16 << 20
) -> DataFrame:
    """Build an inverted index over the untruncated ``text`` of each document, with one row per segment.

    Persist the result, since a search scans it three times.

    A segment is flushed after the document that brings it to ``segment_rows`` or ``segment_bytes``. Segments contain
    no corpus-level statistics, so the union of two indexes is a valid index of the combined corpus.
    """
    if not 0 < segment_rows <= 1 << DOC_INDEX_BITS:
        raise ValueError(f"segment_rows must be between 1 and {1 << DOC_INDEX_BITS}")
    prepare_workers(documents.sparkSession)

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered, n_rows, n_bytes = [], 0, 0
        for batch in batches:
            start = 0
            for end, length in enumerate(
                pc.binary_length(batch["text"]).to_pylist(), start=1
            ):
                n_rows, n_bytes = n_rows + 1, n_bytes + length
                if n_rows == segment_rows or n_bytes >= segment_bytes:
                    yield _build_segment(
                        pa.Table.from_batches([*buffered, batch[start:end]])
                    )
                    buffered, n_rows, n_bytes, start = [], 0, 0, end
            buffered.append(batch[start:])
        if n_rows:
            yield _build_segment(pa.Table.from_batches(buffered))

    return documents.select(
        col("doc_id").cast("long"), text_bytes().alias("text")
    ).mapInArrow(index_partition, _SEGMENTS_SCHEMA)


def _lookup_terms(
    terms: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the terms found in the vocabulary, and their term ids."""
    term_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
    return np.flatnonzero(term_ids >= 0), term_ids[term_ids >= 0]


class _IndexedCorpus(NamedTuple):
    """An index with its corpus statistics: the number of documents with at least one term and their total length."""

    index: DataFrame
    n_documents: int
    n_terms: int

    @classmethod
    def of(cls, index: DataFrame) -> Self:
        lengths_df = index.select(explode("lengths").alias("length")).where(
            col("length") > 0
        )
        return cls(
            index,
            *lengths_df.agg(count("*"), coalesce(F.sum("length"), lit(1))).first(),
        )

    def weights(self, vocabulary: pa.Array) -> np.ndarray:
        """Compute each term's IDF weight from its corpus-wide document frequency."""
        vocab_bc = self.index.sparkSession.sparkContext.broadcast(vocabulary)

        def sum_doc_freqs(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            doc_freqs = np.zeros(len(vocab_bc.value), np.int64)
            for batch in batches:
                matched, term_ids = _lookup_terms(
                    batch["terms"].flatten(), vocab_bc.value
                )
                np.add.at(
                    doc_freqs, term_ids, batch["holders"].flatten().to_numpy()[matched]
                )
            yield pa.record_batch(
                {"term": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}
            )

        doc_freqs_df = self.index.select("terms", "holders").mapInArrow(
            sum_doc_freqs, "term bigint, holders bigint"
        )
        idf = floor(
            1000 * ln((2 * self.n_documents + 2) / (2 * F.sum("holders") + 1))
        ).alias("weight")
        idf_table = doc_freqs_df.groupBy("term").agg(idf).toArrow()
        vocab_bc.destroy()
        weights = np.zeros(len(vocabulary), np.int64)
        weights[idf_table["term"].to_numpy()] = idf_table["weight"].to_numpy()
        return weights


@dataclass(frozen=True)
class _QueryBlock:
    """A block of queries, each stored as its distinct term ids, with the statistics needed to score them."""

    item_ids: list[int | None]
    terms: list[np.ndarray]
    vocabulary: pa.Array
    weights: np.ndarray
    n_documents: int
    n_terms: int

    @classmethod
    def of(cls, queries: pa.Table, corpus: _IndexedCorpus) -> Self:
        vocabulary, term_ids, lengths = build_term_lists(
            queries["text"].combine_chunks()
        )
        terms = list(map(np.unique, np.split(term_ids, np.cumsum(lengths))[:-1]))
        return cls(
            queries["item_id"].to_pylist(),
            terms,
            vocabulary,
            corpus.weights(vocabulary),
            *corpus[1:],
        )

    def _scored_postings(
        self, segment: pa.StructScalar
    ) -> tuple[BitmapSearcher, np.ndarray]:
        """Return a searcher over the query terms' scored postings, and each term's local id in it (-1 if absent)."""
        matched, term_ids = _lookup_terms(segment["terms"].values, self.vocabulary)
        doc_freqs = segment["holders"].values.to_numpy()
        offsets = lengths_to_offsets(doc_freqs)
        posting_indices = expand_spans(offsets[matched], offsets[matched + 1])
        doc_indices = np.frombuffer(segment["places"].as_buffer(), "<u2")[
            posting_indices
        ]
        term_freqs = _decode_term_counts(segment)[posting_indices].astype(np.int64)
        norms = np.array(
            [
                10 + 90 * length * self.n_documents // self.n_terms
                for length in segment["lengths"].as_py()
            ]
        )
        saturated_freqs = (
            1_000_000_000 * term_freqs // (1000 * term_freqs + 8 * norms[doc_indices])
        )
        term_scores = (
            np.repeat(self.weights[term_ids], doc_freqs[matched]) * saturated_freqs
        )
        local_term_ids = np.full(len(self.vocabulary), -1)
        local_term_ids[term_ids] = np.arange(len(term_ids))
        return (
            BitmapSearcher(len(norms), doc_freqs[matched], doc_indices, term_scores),
            local_term_ids,
        )

    def best_hits(
        self, batches: Iterator[pa.RecordBatch], k: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield each query's top ``k`` hits in a partition, using hits from earlier segments to prune later ones."""
        top_hits: list[list[tuple[int, int | None]]] = [[] for _ in self.terms]
        for segment in (
            segment for batch in batches for segment in batch.to_struct_array()
        ):
            searcher, local_term_ids = self._scored_postings(segment)
            doc_ids = segment["doc_ids"].as_py()
            for hits, terms in zip(
                top_hits, (local_term_ids[terms] for terms in self.terms)
            ):
                top_scores = np.array(
                    [score for score, _ in hits] + [1] * (k - len(hits))
                )
                doc_indices, scores = searcher.best(terms[terms >= 0], top_scores)
                hits += zip(
                    scores.tolist(), (doc_ids[doc_index] for doc_index in doc_indices)
                )
                hits[:] = sorted(
                    hits, key=lambda hit: (-hit[0], hit[1] is None, hit[1])
                )[:k]
        rows = [
            (query_index, item_id, doc_id, score)
            for query_index, (item_id, hits) in enumerate(zip(self.item_ids, top_hits))
            for score, doc_id in hits
        ]
        yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(_HITS_SCHEMA)))


def _rank_top_k(queries: pa.Table, corpus: _IndexedCorpus, k: int) -> DataFrame:
    spark = corpus.index.sparkSession
    block_bc = spark.sparkContext.broadcast(_QueryBlock.of(queries, corpus))
    schema = ", ".join(f"{name} bigint" for name in _HITS_SCHEMA.names)
    hits_df = corpus.index.mapInArrow(
        lambda segments: block_bc.value.best_hits(segments, k), schema
    )
    ordering = [desc("score"), asc_nulls_last("doc_id")]
    # Every task emits hits for every query, so a small query set would skew the shuffle. Salt the key (`heat`) to
    # spread a partial top-k across all partitions before the final ranking.
    salt = pmod(
        xxhash64("doc_id"),
        lit(ceil(8 * get_shuffle_partitions(spark) / max(1, len(queries)))),
    )
    partial_df = get_top_n_per_key(
        hits_df.withColumn("heat", salt), ["query", "heat"], ordering, k
    )
    ranked_df = materialize(
        get_top_n_per_key(partial_df, ["query"], ordering, k).select(
            "item_id", "rank", "doc_id", "score"
        )
    )
    block_bc.destroy()
    return ranked_df


def search(
    index: DataFrame, queries: DataFrame, k: int = 10, *, block_bytes: int = 1 << 20
) -> DataFrame:
    """Return the ``rank``, ``doc_id`` and ``score`` of the top ``k`` documents for each query (``item_id``, ``text``).

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Given ``N`` documents
    with ``L`` terms in total, a term with document frequency ``df`` has the IDF weight
    ``w = floor(1000 ln((2N + 2) / (2df + 1)))``, and a document of ``n`` terms has the length norm
    ``m = 10 + 90nN // L``. Each distinct query term with term frequency ``tf`` adds
    ``w * (10**9 tf // (1000tf + 8m))`` to the document's score. Only positive scores are returned.

    Ties are broken by ascending ``doc_id``, nulls last. Texts are never truncated. Null or empty queries and documents
    have no terms, so they never match. Duplicate documents are ranked separately. Queries are deduplicated, and an
    ``item_id`` with several texts gets one ranking per text. Other columns are ignored, and the result is empty if
    either input is empty.

    Queries are broadcast in blocks of about ``block_bytes``, and each block scans the index separately.
    """
    if k < 1:
        raise ValueError("k must be positive")
    prepare_workers(index.sparkSession)
    corpus = _IndexedCorpus.of(index)
    queries = materialize(
        queries.select(
            col("item_id").cast("long"), text_bytes().alias("text")
        ).distinct()
    )
    n_blocks = ceil(
        (queries.agg(F.sum(octet_length("text") + 16)).first()[0] or 1) / block_bytes
    )
    block_id = pmod(xxhash64("item_id", "text"), lit(n_blocks))
    ranked_dfs = (
        _rank_top_k(queries.where(block_id == i).toArrow(), corpus, k)
        for i in range(n_blocks)
    )
    return reduce(DataFrame.unionByName, ranked_dfs)
