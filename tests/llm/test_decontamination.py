"""Test retrieval against exhaustive scoring, and leak verification on injected benchmark items and near misses."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    to_sorted_rows,
    create_df,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, read_rows, get_shared_tables_dir
from tripweave.llm import jobs
from tripweave.llm.decontamination import (
    LeakRule,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
    split_questions_and_answers,
)
from tripweave.llm.kernels.arrays import mix64
from tripweave.llm.kernels.bm25 import B, K1, Bm25Index
from tripweave.llm.kernels.ngram_overlap import NgramOverlap

ITEMS_SCHEMA = "item_id bigint, question string, answer string"


@pytest.mark.parametrize("threshold", [0.051, 0.333, 0.77])
def test_block_max_wand_matches_exhaustive_scoring(threshold):
    rng = np.random.default_rng(3)
    entries = [
        rng.zipf(1.4, rng.integers(1, 20)).astype(np.uint64) % 60 for _ in range(75)
    ]
    index = Bm25Index(entries, threshold)
    queries = [
        rng.integers(len(index.vocabulary), size=rng.integers(1, 50)) for _ in range(60)
    ]
    doc_freq = Counter(word for entry in entries for word in set(entry))
    mean_length = np.mean(list(map(len, entries)))

    def bm25(query_words, entry):
        length_norm = K1 * (1 - B + B * len(entry) / mean_length)
        return sum(
            math.log(1 + (75 - doc_freq[word] + 0.5) / (doc_freq[word] + 0.5))
            * count
            * (K1 + 1)
            / (count + length_norm)
            for word, count in Counter(entry).items()
            if word in query_words
        )

    scores = {
        (query_id, entry_id): bm25(set(index.vocabulary[query]), entry)
        / bm25(set(entry), entry)
        for query_id, query in enumerate(queries)
        for entry_id, entry in enumerate(entries)
    }
    hits = index.search(
        np.repeat(range(60), list(map(len, queries))), np.concatenate(queries)
    )
    expected = {pair: score for pair, score in scores.items() if score >= threshold}
    assert expected and {
        (query, entry): score for query, entry, score in zip(*hits)
    } == pytest.approx(expected)


def test_batched_search_matches_per_query_search():
    rng = np.random.default_rng(5)
    entries = [
        rng.zipf(1.2, rng.integers(4, 40)).astype(np.uint64) % 5000 for _ in range(4001)
    ]
    index = Bm25Index(entries, 0.4)
    sampled_ids = rng.integers(len(entries), size=300)
    queries = [
        np.searchsorted(index.vocabulary, entries[entry]) for entry in sampled_ids
    ]
    batched_hits = list(
        zip(
            *index.search(
                np.repeat(range(300), list(map(len, queries))), np.concatenate(queries)
            )
        )
    )
    per_query_hits = [
        index.search(np.full(len(query), query_id), query)
        for query_id, query in enumerate(queries)
    ]
    assert sorted(batched_hits) == sorted(
        hit for hits in per_query_hits for hit in zip(*hits)
    )
    assert {
        (query, entry) for query, entry, score in batched_hits if score > 0.999
    } >= set(enumerate(sampled_ids))


def test_rejects_zero_threshold():
    with pytest.raises(ValueError, match="positive"):
        Bm25Index([np.arange(3, dtype=np.uint64)], 0)


WORDS_STRATEGY = st.lists(st.integers(1, 3), max_size=30)
CHECKS_STRATEGY = st.lists(
    st.tuples(st.integers(0, 3), st.integers(0, 30), st.integers(0, 30)), max_size=12
)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(WORDS_STRATEGY, min_size=4, max_size=4),
    WORDS_STRATEGY,
    CHECKS_STRATEGY,
    st.integers(1, 5),
)
def test_words_found_matches_brute_force_ngram_search(
    fields, text, checks, ngram_words
):
    def hash_words(words):
        return mix64(np.array(words, np.uint64))

    def count_matched_words(field, span):
        width = min(ngram_words, len(field))
        ngrams = [span[i : i + width] for i in range(len(span))]
        starts = [
            i for i in range(len(field) - width + 1) if field[i : i + width] in ngrams
        ]
        return len({i + offset for i in starts for offset in range(width)})

    checks = [
        (field, *sorted(min(bound, len(text)) for bound in bounds))
        for field, *bounds in checks
    ]
    field_ids, starts, ends = np.array(checks, np.int64).reshape(-1, 3).T
    actual = NgramOverlap(list(map(hash_words, fields)), ngram_words).words_found(
        field_ids, hash_words(text), starts, ends
    )
    assert actual.tolist() == [
        count_matched_words(fields[field], text[start:end])
        for field, start, end in checks
    ]


@pytest.fixture(scope="module")
def planted():
    rng = random.Random(11)
    items = [
        (item_id, generate_text(rng, 25), generate_text(rng, 8))
        for item_id in range(30)
    ]
    items += [
        (30, generate_text(rng, 400), None),
        (31, None, None),
        (32, "the", ""),
        items[0],
    ]
    item_texts = [f"{question} {answer or ''}" for _, question, answer in items]
    edited_words = item_texts[3].split()
    edited_words[15] = "changed"
    injected_texts = {
        1: item_texts[0],
        2: item_texts[1].upper().replace(" ", " “\n"),
        3: items[2][1],
        4: " ".join(edited_words),
        5: item_texts[30],
        6: f"{generate_text(rng, 90_000)} {item_texts[4]} {item_texts[5]}",
        7: " ".join(sorted(item_texts[6].split())),
        8: " ".join(item_texts[7].split()[:8]),
    }
    rows = [
        (doc_id, f"{generate_text(rng, 57 * doc_id)} {text} {generate_text(rng, 9)}")
        for doc_id, text in injected_texts.items()
    ]
    return items, [
        *rows,
        rows[0],
        (1, "another text under the same id"),
        (None, item_texts[8]),
        *make_edge_case_documents(),
    ]


EXPECTED_LEAKS = [
    (1, 0),
    (1, 0),
    (2, 1),
    (3, 2),
    (4, 3),
    (5, 30),
    (6, 4),
    (6, 5),
    (None, 8),
]


def test_flags_copied_items_but_not_shuffled_words_or_short_phrases(spark, planted):
    items, rows = planted
    flagged = flag_contaminated(
        with_conflicting_columns(create_df(spark, rows)),
        create_df(spark, items, ITEMS_SCHEMA),
    ).collect()
    assert len(flagged) == len(rows) and all(
        row.contaminated == bool(row.leaks) for row in flagged
    )
    assert (
        to_sorted_rows(
            (row.doc_id, leak.item_id) for row in flagged for leak in row.leaks
        )
        == EXPECTED_LEAKS
    )
    overlaps = {
        leak.item_id: (leak.question_overlap, leak.answer_overlap)
        for row in flagged
        for leak in row.leaks
    }
    assert (overlaps[0], overlaps[2], overlaps[3]) == ((1, 1), (1, 0), (24 / 25, 1))


def test_detects_full_field_or_long_excerpt_regardless_of_item_length(spark):
    rng = random.Random(12)
    items = [
        (0, generate_text(rng, 16), generate_text(rng, 300)),
        (1, generate_text(rng, 900), generate_text(rng, 20)),
    ]
    words = items[1][1].split()
    injected_texts = [
        items[0][1],
        items[1][2],
        " ".join(words[333:413]),
        " ".join(words[333:363]),
    ]
    rows = [
        (doc_id, f"{generate_text(rng, 150)} {text} {generate_text(rng, 40)}")
        for doc_id, text in enumerate(injected_texts)
    ]
    leaks = find_leaks(create_df(spark, rows), create_df(spark, items, ITEMS_SCHEMA))
    assert to_sorted_rows(leaks.select("doc_id", "item_id")) == [
        (0, 0),
        (1, 1),
        (2, 1),
        (3, 1),
    ]


def test_detects_13_gram_but_not_12_gram_overlap_at_any_offset(spark):
    words = [f"word{i}" for i in range(200)]
    items = [
        (0, " ".join(words[:170]), " ".join(words[170:])),
        (1, " ".join(words[:59]), None),
    ]
    filler = generate_text(random.Random(13), 150)
    rows = [
        (start, f"{filler} {' '.join(words[start : start + 13])}")
        for start in range(188)
    ]
    # Adjacent documents hold consecutive excerpts; a match must not span document boundaries.
    rows += [
        (1000 + start, " ".join(words[start : start + 12]))
        for start in range(0, 200, 12)
    ]
    rows += [(2000, " ".join(words[:8] + words[9:17]))]
    leaks = find_leaks(create_df(spark, rows), create_df(spark, items, ITEMS_SCHEMA))
    expected = [(start, 0) for start in range(188)] + [
        (start, 1) for start in range(47)
    ]
    assert to_sorted_rows(leaks.select("doc_id", "item_id")) == to_sorted_rows(expected)


def test_sharded_benchmark_index_matches_single_index(spark, planted):
    items, rows = planted
    leaks = find_leaks(
        create_df(spark, rows), create_df(spark, items, ITEMS_SCHEMA), index_bytes=5000
    )
    assert to_sorted_rows(leaks.select("doc_id", "item_id")) == EXPECTED_LEAKS
    assert_same_rows(
        leaks, find_leaks(create_df(spark, rows), create_df(spark, items, ITEMS_SCHEMA))
    )


def test_detects_short_items_and_items_without_spaces(spark):
    japanese = "日本の首都はどこですか。理由も述べなさい。答えは東京です。"
    thai = "เมืองหลวงของไทยคืออะไร"
    items = list(
        enumerate(
            [japanese, "Capital of France?", "Ready? Go!", "Photosynthesis", thai]
        )
    )
    contaminated_texts = [
        f"前の文{japanese.replace('。', '！')}後の文",
        "The capital of France is big.",
        "ready, go",
        "PHOTOSYNTHESIS.",
    ]
    clean_texts = [
        "日本の首都は大きいです。",
        "France, capital of cheese",
        "Go, ready or not",
        "Plants use photosynthesis.",
    ]
    rows = list(enumerate([*contaminated_texts, f"คำถาม{thai}ครับ", *clean_texts]))
    leaks = find_leaks(
        create_df(spark, rows),
        split_questions_and_answers(
            create_df(spark, items, "item_id bigint, text string")
        ),
    )
    assert to_sorted_rows(leaks.select("doc_id", "item_id", "score")) == [
        (i, i, 1) for i in range(5)
    ]


def matches_leak_rule(question, answer, words, ngrams, rule=LeakRule()):
    """Evaluate every condition of the leak rule directly, without an index."""
    fields, match_counts = (question, answer), []
    for field in fields:
        width = min(rule.ngram_words, len(field))
        starts = [
            i for i in range(len(field) - width + 1) if field[i : i + width] in ngrams
        ]
        match_counts.append(
            len({i + offset for i in starts for offset in range(width)})
        )
    item = question + answer
    if len(item) < 2:
        return item == words != ()
    return (
        sum(match_counts)
        >= max(
            min(rule.min_words, len(item)),
            min(rule.min_overlap * len(item), rule.excerpt_words),
        )
        or any(
            n >= max(rule.min_words, rule.min_field_overlap * len(field))
            for n, field in zip(match_counts, fields)
        )
        or any(
            item[i : i + rule.run_words] in ngrams
            for i in range(len(item) - rule.run_words + 1)
        )
    )


def brute_force_leaks(rows, items):
    def tokenize(text):
        return tuple(re.findall(r"[^\W_]+", (text or "").lower()))

    tokenized_items = {
        (item_id, tokenize(question), tokenize(answer))
        for item_id, question, answer in items
    }
    for doc_id, text in rows:
        words = tokenize(text)
        ngrams = {
            words[i : i + width]
            for width in (1, 2, 3, 4, 13)
            for i in range(len(words))
        }
        yield from (
            (doc_id, item_id)
            for item_id, *fields in tokenized_items
            if matches_leak_rule(*fields, words, ngrams)
        )


def test_job_matches_brute_force_on_edited_excerpts(spark, tmp_path):
    rng = random.Random(14)
    items = [
        (
            item_id,
            generate_text(rng, rng.randint(3, 90)),
            generate_text(rng, rng.randint(1, 25)).replace(".", ""),
        )
        for item_id in range(40)
    ]
    rows = []
    for doc_id in range(400):
        words = " ".join(rng.choice(items)[1:]).split()
        excerpt = words[rng.choice([0, rng.randrange(len(words))]) :][
            : rng.choice([12, 13, 25, 200])
        ]
        edited_words = [
            word if rng.random() > doc_id % 4 / 16 else "changed" for word in excerpt
        ]
        rows.append(
            (
                doc_id,
                f"{generate_text(rng, rng.randrange(200))} {' '.join(edited_words)} {generate_text(rng, 30)}",
            )
        )
    create_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    benchmark_rows = [
        (item_id, f"{question}\n{answer}") for item_id, question, answer in items
    ]
    create_df(spark, benchmark_rows, "item_id bigint, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    actual = jobs.benchmark_leaks(spark, str(tmp_path)).selectExpr(
        "doc_id", "explode(leaks.item_id)"
    )
    expected = to_sorted_rows(brute_force_leaks(rows, items))
    assert to_sorted_rows(actual) == expected and 100 < len(expected) < 300


def test_drops_only_contaminated_rows(as_if_large, planted):
    items, rows = planted
    clean_df = drop_contaminated(
        create_df(as_if_large, rows), create_df(as_if_large, items, ITEMS_SCHEMA)
    )
    assert to_sorted_rows(clean_df) == to_sorted_rows([*rows[6:8], rows[9], *rows[11:]])


def test_handles_empty_tables(spark, planted):
    items, rows = planted
    assert (
        flag_contaminated(
            create_df(spark, []), create_df(spark, items, ITEMS_SCHEMA)
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            create_df(spark, rows[:3]), create_df(spark, [], ITEMS_SCHEMA)
        ).count()
        == 3
    )


def test_split_uses_last_sentence_as_answer(spark):
    rows = [
        (0, "Add 1.5 and 2. What is it? 3.5"),
        (1, "Name it\nA fox.\n"),
        (2, "One sentence."),
        (3, None),
    ]
    assert to_sorted_rows(
        split_questions_and_answers(
            create_df(spark, rows, "item_id bigint, text string")
        )
    ) == [
        (0, "Add 1.5 and 2. What is it?", " 3.5"),
        (1, "Name it\n", "A fox.\n"),
        (2, "One sentence.", ""),
        (3, "", ""),
    ]


def test_job_flags_exactly_the_documents_containing_benchmark_items(spark):
    tables_dir = get_shared_tables_dir("sf0.01")
    items = [item["text"].lower() for item in read_rows(tables_dir, "benchmark")]
    texts = {
        row["doc_id"]: row["text"].lower() for row in read_rows(tables_dir, "documents")
    }
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    ]
    assert any(contaminated for _, contaminated in expected)
    assert to_sorted_rows(
        jobs.benchmark_leaks(spark, tables_dir).select("doc_id", "contaminated")
    ) == to_sorted_rows(expected)
