"""Test byte- and word-level substring deduplication, and their kernels, against brute-force implementations."""

import hashlib
import random
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    to_sorted_rows,
    create_df,
    make_edge_case_documents,
    generate_text,
    run_reference_query,
    with_conflicting_columns,
)
from tests.plan_checks import assert_scalable_plan
from tests.support import read_rows, get_shared_tables_dir
from tripweave.llm import jobs
from tripweave.llm.kernels.arrays import lengths_to_offsets
from tripweave.llm.kernels.lcp_merge import front_encode, merge_runs
from tripweave.llm.kernels.suffix_automaton import SuffixAutomaton
from tripweave.llm.statements import REPEATED_WORDS_SQL
from tripweave.llm.substring_dedup import remove_repeated_words
from tripweave.llm.suffix_dedup import remove_repeated_bytes


def brute_force_repeat_removal(rows, tokenize, width):
    """Yield the document ID, tokens, retained tokens and removed spans for each row."""
    sequences = [
        (float("inf") if doc_id is None else doc_id, tokenize((text or "").encode()))
        for doc_id, text in rows
    ]
    first_rank_by_window = {}
    for rank, tokens in sorted(sequences):
        for start in range(len(tokens) - width + 1):
            first_rank_by_window.setdefault(tokens[start : start + width], rank)
    for (doc_id, _), (rank, tokens) in zip(rows, sequences):
        removed_mask = [False] * len(tokens)
        for start in range(len(tokens) - width + 1):
            if first_rank_by_window[tokens[start : start + width]] < rank:
                removed_mask[start : start + width] = [True] * width
        removed_runs = [
            list(run)
            for is_removed, run in groupby(range(len(tokens)), removed_mask.__getitem__)
            if is_removed
        ]
        retained_tokens = [
            token for token, is_removed in zip(tokens, removed_mask) if not is_removed
        ]
        yield doc_id, tokens, retained_tokens, [
            (run[0], run[-1] + 1) for run in removed_runs
        ]


def expected_byte_results(rows, width):
    return [
        (
            doc_id,
            len(text),
            len(text) - len(retained_bytes),
            spans,
            bytes(retained_bytes),
        )
        for doc_id, text, retained_bytes, spans in brute_force_repeat_removal(
            rows, bytes, width
        )
    ]


def expected_word_results(rows, width):
    return [
        (
            doc_id,
            len(words),
            len(words) - len(retained_words),
            spans,
            b" ".join(retained_words).decode(),
        )
        for doc_id, words, retained_words, spans in brute_force_repeat_removal(
            rows, lambda text: tuple(text.split()), width
        )
    ]


def collect_sorted_rows(df):
    return to_sorted_rows(
        (*row[:3], list(map(tuple, row.spans)), row[4]) for row in df.collect()
    )


@pytest.mark.parametrize(
    "width, options",
    [(50, {}), (50, {"block_bytes": 6000, "hot_count": 6}), (7, {"block_bytes": 9000})],
)
def test_removes_repeated_bytes(spark, width, options):
    rows = make_edge_case_documents()
    result_df = remove_repeated_bytes(
        with_conflicting_columns(create_df(spark, rows)), width, **options
    )
    assert_scalable_plan(result_df)
    assert collect_sorted_rows(result_df) == to_sorted_rows(
        expected_byte_results(rows, width)
    )


@pytest.mark.parametrize(
    "width, options",
    [
        (13, {"shard_words": 100, "section_words": 30}),
        (13, {"block_bytes": 6000, "shard_words": 20, "broadcast": False}),
        (2, {"block_bytes": 9000}),
    ],
)
def test_removes_repeated_words(spark, width, options):
    rows = make_edge_case_documents()
    result_df = remove_repeated_words(
        with_conflicting_columns(create_df(spark, rows)), width, **options
    )
    assert_scalable_plan(result_df)
    assert collect_sorted_rows(result_df) == to_sorted_rows(
        expected_word_results(rows, width)
    )


def test_very_long_texts_are_not_truncated(spark):
    long_text = generate_text(random.Random(1), 60_000)
    rows = [
        (3, long_text),
        (1, long_text[200_000:] + " a" * 150_000),
        (2, "a " * 300_000),
        (4, "z" * 300_000),
        (5, "z" * 60),
    ]
    assert collect_sorted_rows(
        remove_repeated_bytes(create_df(spark, rows))
    ) == to_sorted_rows(expected_byte_results(rows, 50))
    assert collect_sorted_rows(
        remove_repeated_words(create_df(spark, rows))
    ) == to_sorted_rows(expected_word_results(rows, 13))


@pytest.mark.parametrize(
    "rows",
    [[], [(1, None)], [(1, "nothing repeats")]],
    ids=["no rows", "null", "unique"],
)
def test_handles_corpus_without_repeats(spark, rows):
    assert collect_sorted_rows(
        remove_repeated_bytes(create_df(spark, rows))
    ) == expected_byte_results(rows, 50)
    assert collect_sorted_rows(
        remove_repeated_words(create_df(spark, rows))
    ) == expected_word_results(rows, 13)


def test_jobs_report_digests_of_retained_text(spark):
    tables_dir = get_shared_tables_dir("sf0.001")
    rows = [(row["doc_id"], row["text"]) for row in read_rows(tables_dir, "documents")]
    assert to_sorted_rows(jobs.repeated_bytes(spark, tables_dir)) == to_sorted_rows(
        (*id_and_counts, len(spans), hashlib.sha256(retained_bytes).hexdigest())
        for *id_and_counts, spans, retained_bytes in expected_byte_results(rows, 50)
    )
    assert (
        to_sorted_rows(jobs.repeated_words(spark, tables_dir))
        == run_reference_query(REPEATED_WORDS_SQL, tables_dir, "documents")
        == to_sorted_rows(
            (*id_and_counts, hashlib.sha256(retained_text.encode()).hexdigest())
            for *id_and_counts, _, retained_text in expected_word_results(rows, 13)
        )
    )


BYTE_STRINGS_STRATEGY = st.lists(st.sampled_from([0, 1, 255]), max_size=6).map(bytes)


@given(
    st.lists(
        st.lists(BYTE_STRINGS_STRATEGY, min_size=1).map(sorted), min_size=1, max_size=9
    )
)
def test_merging_front_coded_runs_returns_sorted_order_and_lcp_lengths(runs):
    strings = [string for run in runs for string in run]
    run_offsets = lengths_to_offsets(list(map(len, runs)))
    matrix = np.array([list(string.ljust(6, b"\0")) for string in strings], np.uint8)
    prefix_lengths, suffixes = front_encode(
        matrix,
        np.array(list(map(len, strings))),
        np.isin(range(len(strings)), run_offsets),
    )
    order, lcp_lengths = zip(
        *merge_runs(
            prefix_lengths.tolist(),
            suffixes.to_arrow().to_pylist(),
            run_offsets.tolist(),
        )
    )
    merged = [strings[index] for index in order]
    assert merged == sorted(strings) and sorted(order) == list(range(len(strings)))
    assert list(lcp_lengths) == [
        len(commonprefix(pair)) for pair in zip([b"", *merged], merged)
    ]


RANKED_TEXTS_STRATEGY = st.lists(
    st.tuples(st.integers(0, 4), st.text("abc", max_size=40)), min_size=1
)


@given(
    RANKED_TEXTS_STRATEGY.map(sorted),
    RANKED_TEXTS_STRATEGY,
    st.sampled_from([1, 2, 4, 40]),
)
def test_matching_statistics_count_only_earlier_passages(passages, queries, limit):
    def to_automaton_input(ranked_texts):
        ranks, texts = zip(*ranked_texts)
        return (
            pa.array(list("".join(texts)), pa.string()),
            lengths_to_offsets(list(map(len, texts))),
            np.array(ranks),
        )

    def longest_suffix_match(prefix, rank):
        earlier_texts = [
            "",
            *(text for passage_rank, text in passages if passage_rank < rank),
        ]
        return max(
            len(prefix) - start
            for start in range(len(prefix) + 1)
            if any(prefix[start:] in text for text in earlier_texts)
        )

    automaton = SuffixAutomaton.from_bytes(
        SuffixAutomaton(*to_automaton_input(passages)).to_bytes()
    )
    assert automaton.matching_statistics(
        *to_automaton_input(queries), limit
    ).tolist() == [
        min(limit, longest_suffix_match(query[: end + 1], rank))
        for rank, query in queries
        for end in range(len(query))
    ]
