"""Test that bitmap-based search ranks documents the same as exhaustive scoring."""

import math
import random
import re
from collections import Counter
from unittest import mock

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tests.llm.corpora import (
    to_sorted_rows,
    create_df,
    make_edge_case_documents,
    generate_text,
    run_reference_query,
    with_conflicting_columns,
)
from tests.support import get_shared_tables_dir
from tripweave.llm import jobs, statements
from tripweave.llm.kernels.presence_masks import BitmapSearcher
from tripweave.llm.lexical_search import build_index, search
from tripweave.scaling.scratch import materialize

ITEMS_SCHEMA = "item_id bigint, text string"

LONG_TEXT = generate_text(random.Random(2), 40_000)
ROWS = [
    *make_edge_case_documents(),
    (5, LONG_TEXT),
    *((doc_id, "Same: text") for doc_id in [*range(30, 10, -1), None]),
]
QUERIES = [
    *enumerate([generate_text(random.Random(seed), 3 * seed) for seed in range(12)]),
    *enumerate(
        [
            None,
            "?!",
            "unheard",
            "SAME same",
            "É",
            "é 😀",
            "no\xa0break here",
            "the",
            LONG_TEXT[:3000],
        ],
        start=20,
    ),
    (1, "two words"),
    (None, "one"),
    (None, "one"),
]


def extract_terms(text):
    return [
        term.encode().lower()
        for term in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    ]


def brute_force_search(rows, queries, k):
    documents = [
        (doc_id, Counter(extract_terms(text)))
        for doc_id, text in rows
        if extract_terms(text)
    ]
    total_terms = sum(term_freqs.total() for _, term_freqs in documents)
    doc_freqs = Counter(term for _, term_freqs in documents for term in term_freqs)

    def idf(term):
        return math.floor(
            1000 * math.log((2 * len(documents) + 2) / (2 * doc_freqs[term] + 1))
        )

    def bm25_score(terms, term_freqs):
        length_norm = 10 + 90 * term_freqs.total() * len(documents) // total_terms
        return sum(
            idf(term)
            * (10**9 * term_freqs[term] // (1000 * term_freqs[term] + 8 * length_norm))
            for term in terms
        )

    for item_id, text in set(queries):
        scored = sorted(
            (-bm25_score(set(extract_terms(text)), term_freqs), doc_id is None, doc_id)
            for doc_id, term_freqs in documents
        )
        yield from (
            (item_id, rank, hit[2], -hit[0])
            for rank, hit in enumerate(scored[:k], start=1)
            if hit[0]
        )


def make_postings(impacts):
    """Build an index segment from a term-by-document matrix of score contributions."""
    term_ids, doc_indices = np.nonzero(impacts)
    return BitmapSearcher(
        impacts.shape[1],
        np.bincount(term_ids),
        doc_indices,
        impacts[term_ids, doc_indices],
    )


@pytest.mark.parametrize(
    "k, segments, block_bytes",
    [
        (10, {}, 1 << 20),
        (3, {"segment_rows": 7}, 2000),
        (500, {"segment_bytes": 5000}, 1 << 20),
    ],
)
def test_rankings_match_brute_force(spark, k, segments, block_bytes):
    index = materialize(
        build_index(with_conflicting_columns(create_df(spark, ROWS)), **segments)
    )
    ranked_df = search(
        index,
        with_conflicting_columns(create_df(spark, QUERIES, ITEMS_SCHEMA)),
        k,
        block_bytes=block_bytes,
    )
    assert to_sorted_rows(ranked_df) == to_sorted_rows(
        brute_force_search(ROWS, QUERIES, k)
    )


def test_scores_are_exact_for_term_frequencies_around_uint8_limit_and_multi_chunk_texts(
    spark,
):
    repeated_term_rows = [
        (count, "echo " * count + "end")
        for count in (1, 254, 255, 256, 70_000, 250_000)
    ]
    rows = [
        *repeated_term_rows[:5],
        (2, LONG_TEXT),
        repeated_term_rows[5],
        (3, "end " + LONG_TEXT),
    ]
    queries = [(1, "echo"), (2, "end " + LONG_TEXT[:200])]
    ranked_df = search(
        build_index(create_df(spark, rows).coalesce(1)),
        create_df(spark, queries, ITEMS_SCHEMA),
    )
    assert to_sorted_rows(ranked_df) == to_sorted_rows(
        brute_force_search(rows, queries, 10)
    )


def test_search_supports_union_of_indexes(spark):
    indexes = [
        materialize(build_index(create_df(spark, ROWS[offset::2]))) for offset in (0, 1)
    ]
    ranked_df = search(
        indexes[0].union(indexes[1]), create_df(spark, QUERIES, ITEMS_SCHEMA)
    )
    assert to_sorted_rows(ranked_df) == to_sorted_rows(
        brute_force_search(ROWS, QUERIES, 10)
    )


def test_term_present_in_every_document_returns_no_hits(spark):
    index = build_index(
        create_df(
            spark, [(doc_id, "the" if doc_id else "the end") for doc_id in range(1000)]
        )
    )
    ranked_df = search(
        index, create_df(spark, [(1, "the"), (2, "the end")], ITEMS_SCHEMA)
    )
    assert to_sorted_rows(ranked_df.select("item_id", "rank", "doc_id")) == [(2, 1, 0)]


@pytest.mark.parametrize(
    "rows, queries", [([], QUERIES), (ROWS, []), ([(1, None), (2, "...")], QUERIES)]
)
def test_input_without_terms_returns_no_hits(spark, rows, queries):
    assert (
        search(
            build_index(create_df(spark, rows)), create_df(spark, queries, ITEMS_SCHEMA)
        ).collect()
        == []
    )


@given(
    arrays(
        np.int64,
        st.tuples(st.integers(1, 90), st.integers(1, 140)),
        elements=st.sampled_from([0, 0, 1, 2, 9]),
    ),
    st.lists(st.integers(1, 30), min_size=1, max_size=4),
)
def test_pruning_keeps_all_documents_at_or_above_top_k_threshold(impacts, top_k_scores):
    impacts[:, 0] += 1
    doc_scores = impacts.sum(axis=0)
    threshold = sorted([*doc_scores, *top_k_scores])[-len(top_k_scores)]
    doc_indices, scores = make_postings(impacts).best(
        np.arange(len(impacts)), np.array(top_k_scores)
    )
    assert dict(zip(doc_indices, scores)) == {
        doc_index: score
        for doc_index, score in enumerate(doc_scores)
        if score >= threshold
    }


def test_pruning_skips_scoring_most_documents():
    rng = np.random.default_rng(0)
    postings = make_postings(
        rng.integers(80, 100, (20, 4096)) * (rng.random((20, 4096)) < 0.2)
    )
    with mock.patch.object(postings, "scores", wraps=postings.scores) as scores_spy:
        postings.best(np.arange(20), np.ones(10, np.int64))
    assert (
        10 <= sum(len(call.args[1]) for call in scores_spy.call_args_list) < 4096 / 10
    )


def test_job_matches_reference_sql(spark):
    tables_dir = get_shared_tables_dir("sf0.01")
    expected = run_reference_query(
        statements.BEST_MATCHES_SQL, tables_dir, "documents", "benchmark"
    )
    assert to_sorted_rows(jobs.best_matches(spark, tables_dir)) == expected != []
