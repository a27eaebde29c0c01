"""Test the quality filter's metrics against a reference implementation and its predictions against held-out labels."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import (
    to_sorted_rows,
    create_df,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_shared_tables_dir
from tripweave.llm import jobs, quality
from tripweave.llm.tables import read_table

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_base_metrics(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    metrics = (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        n_repeat_words,
    )
    return *metrics, len(words) < 10 or 100 * n_repeat_words > 20 * len(words)


def test_metrics_and_base_rules_match_reference(spark):
    rows = [*make_edge_case_documents(), (5, generate_text(random.Random(2), 100_000))]
    scored_df = quality.score_quality(
        with_conflicting_columns(create_df(spark, rows)), np.zeros(16)
    )
    expected = [(doc_id, *compute_base_metrics(text or "")) for doc_id, text in rows]
    assert to_sorted_rows(
        scored_df.select("doc_id", *METRIC_COLUMNS, "kept", "row")
    ) == to_sorted_rows((*row, not row[-1], "mine") for row in expected)


def test_score_is_mean_log_ratio_of_unigrams_and_bigrams(spark):
    def count_ngrams(*texts):
        tokenized_texts = [re.findall(r"\w+|[^\w\s]+", text) for text in texts]
        return Counter(
            ngram
            for tokens in tokenized_texts
            for ngram in [*tokens, *zip(tokens, tokens[1:])]
        )

    rows = [(0, "the cat sat, the dog sat"), (1, "the dog ran"), (2, "BUY!! the BUY!!")]
    target_counts = count_ngrams(rows[0][1], rows[1][1])
    raw_counts = count_ngrams(*(text for _, text in rows))

    def expected_score(text):
        scale = target_counts.total() / raw_counts.total()
        ratios = [
            (target_counts[ngram] + 0.5) / (raw_counts[ngram] * scale + 0.5)
            for ngram in count_ngrams(text).elements()
        ]
        return sum(map(math.log, ratios)) / len(ratios)

    log_ratios = quality.fit_log_ratios(
        create_df(spark, rows[:2]), create_df(spark, rows), prior=0.5
    )
    scores = dict(
        quality.score_quality(create_df(spark, rows), log_ratios)
        .select("doc_id", "score")
        .collect()
    )
    assert scores == pytest.approx(
        {doc_id: expected_score(text) for doc_id, text in rows}
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_predictions_agree_with_held_out_labels(spark, scale):
    documents, labels = (
        read_table(spark, get_shared_tables_dir(scale), name)
        for name in ("documents", "labels")
    )
    trusted_df = quality.select_trusted_documents(
        documents, labels.where("doc_id % 2 = 0")
    )
    scored_df = quality.score_quality(
        documents, quality.fit_log_ratios(trusted_df, documents)
    ).where("NOT base_failed")
    held_out_df = scored_df.join(labels.where("doc_id % 2 = 1"), "doc_id")
    confusion_matrix = Counter(
        map(tuple, held_out_df.select("quality", "kept").collect())
    )
    assert confusion_matrix[1, True] > 20
    assert confusion_matrix[1, False] == 0
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]


def test_trusted_documents_are_high_quality_non_toxic_and_capped(spark):
    documents = create_df(spark, [(doc_id, "text") for doc_id in range(6)])
    rows = [(0, 1, 0), (1, 1, None), (2, 1, 1), (3, 0, 0), (4, None, 0), (0, 1, 0)]
    labels = create_df(spark, rows, "doc_id bigint, quality int, toxic int")
    assert to_sorted_rows(
        quality.select_trusted_documents(documents, labels).select("doc_id")
    ) == [(0,), (1,)]
    assert (
        quality.select_trusted_documents(documents, labels, max_documents=1).count()
        == 1
    )


def test_only_base_rules_apply_without_trusted_documents(spark):
    empty_df = create_df(spark, [])
    documents = create_df(spark, make_edge_case_documents())
    assert not quality.fit_log_ratios(empty_df, documents).any()
    assert (
        quality.score_quality(
            empty_df, quality.fit_log_ratios(empty_df, empty_df)
        ).collect()
        == []
    )


def test_job_scores_every_document(spark):
    tables_dir = get_shared_tables_dir("sf0.001")
    scored_df = jobs.quality_verdicts(spark, tables_dir)
    assert scored_df.columns == ["doc_id", *METRIC_COLUMNS, "kept", "score"]
    text_by_id = dict(
        read_table(spark, tables_dir, "documents").select("doc_id", "text").collect()
    )
    rows = scored_df.collect()
    assert to_sorted_rows(row[:7] for row in rows) == to_sorted_rows(
        (doc_id, *compute_base_metrics(text)) for doc_id, text in text_by_id.items()
    )
    assert all(row.kept == (not row.base_failed and row.score >= -0.3) for row in rows)
    trusted_ids = {
        row.doc_id
        for row in read_table(spark, tables_dir, "labels")
        .where("quality = 1 AND toxic = 0")
        .collect()
    }
    assert all(
        row.kept for row in rows if row.doc_id in trusted_ids and not row.base_failed
    )
