"""Test that the chunk-based similarity join finds the same spelling variants as an all-pairs comparison."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import array_repeat, explode, lit

from tests.llm.corpora import (
    to_sorted_rows,
    create_df,
    run_reference_query,
    with_conflicting_columns,
)
from tests.support import get_shared_tables_dir
from tripweave.llm import jobs, spelling, statements


def is_one_edit_apart(left, right):
    if len(left) == len(right):
        return sum(map(str.__ne__, left, right)) == 1
    shorter, longer = sorted([left, right], key=len)
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def brute_force_spelling_variants(word_counts, min_length):
    word_counts = {
        word: n
        for word, n in word_counts.items()
        if word and len(word) >= min_length and n >= 2
    }
    neighbors = {
        word: sorted(
            (-word_counts[other], other)
            for other in word_counts
            if is_one_edit_apart(word, other)
        )
        for word in word_counts
    }
    corrections = {
        word: candidates[0][1]
        for word, candidates in neighbors.items()
        if candidates and -candidates[0][0] >= 10 * word_counts[word]
    }

    def find_root(word):
        return find_root(corrections[word]) if word in corrections else word

    return to_sorted_rows(
        (
            word,
            corrections.get(word),
            find_root(word),
            n,
            len(neighbors[word]),
            word_counts.get(corrections.get(word)),
        )
        for word, n in word_counts.items()
    )


def make_occurrences_df(spark, word_counts):
    words_df = create_df(spark, list(word_counts.items()), "word string, times int")
    return words_df.select(
        explode(array_repeat("word", "times")).alias("word"), lit("mine").alias("n")
    )


def make_dense_vocabulary():
    rng = random.Random(0)
    words = ("".join(rng.choices("aaé😀", k=rng.randint(0, 9))) for _ in range(900))
    return {word: rng.choice([1, 2, 2, 2, 3, 20, 20, 30, 200]) for word in words} | {
        None: 5
    }


@pytest.mark.parametrize(
    "large, bucket_pairs",
    [(False, 10**9), (True, 3)],
    ids=["whole buckets", "split buckets"],
)
def test_groups_match_brute_force(spark, as_if_large, large, bucket_pairs):
    word_counts = make_dense_vocabulary()
    occurrences_df = make_occurrences_df(as_if_large if large else spark, word_counts)
    groups_df = spelling.group_spellings(
        occurrences_df, min_length=1, bucket_pairs=bucket_pairs
    )
    assert to_sorted_rows(groups_df) == brute_force_spelling_variants(word_counts, 1)


def test_corrections_resolve_to_root_and_ties_break_lexicographically(spark):
    long_word = "ab" * 150
    word_counts = {
        "abcdefg": 20_000,
        "abcdefgh": 2000,
        "abcdefghi": 200,
        "xbcdefghi": 20,
        "xbcdeghi": 2,
    }
    word_counts |= {
        "station": 2,
        "stations": 20,
        "stetion": 20,
        "statiön": 19,
        "statio": 99,
        "statioz": 1,
        "faraway": 2,
    }
    word_counts |= {long_word: 20, long_word[:99] + long_word[100:]: 2}
    assert to_sorted_rows(
        spelling.group_spellings(make_occurrences_df(spark, word_counts))
    ) == to_sorted_rows(
        [
            ("abcdefg", None, "abcdefg", 20_000, 1, None),
            ("abcdefgh", "abcdefg", "abcdefg", 2000, 2, 20_000),
            ("abcdefghi", "abcdefgh", "abcdefg", 200, 2, 2000),
            ("xbcdefghi", "abcdefghi", "abcdefg", 20, 2, 200),
            ("xbcdeghi", "xbcdefghi", "abcdefg", 2, 1, 20),
            ("station", "stations", "stations", 2, 3, 20),
            ("stations", None, "stations", 20, 1, None),
            ("stetion", None, "stetion", 20, 1, None),
            ("statiön", None, "statiön", 19, 1, None),
            ("faraway", None, "faraway", 2, 0, None),
            (long_word, None, long_word, 20, 1, None),
            (long_word[:99] + long_word[100:], long_word, long_word, 2, 1, 20),
        ]
    )


def test_common_prefix_does_not_cause_bucket_skew(spark):
    rng = random.Random(0)
    words = {
        "international" + "".join(rng.choices("abcdefghijklmnop", k=8))
        for _ in range(5000)
    }
    bucketed_df = spelling._build_bounded_buckets(
        create_df(spark, [(word, 2) for word in words], "word string, n bigint"), 100
    )
    bucket_sizes = Counter(
        row[:3] for row in bucketed_df.select("width", "head", "tail").collect()
    )
    assert max(bucket_sizes.values()) <= 10 and sum(
        size**2 for size in bucket_sizes.values()
    ) < 20 * len(words)


def test_extracts_maximal_letter_runs_and_lowercases_only_ascii(spark):
    rows = [
        (1, "ÉCOLIERS Stations2go short STRAßE×en zażółćabcdefg"),
        (2, None),
        (3, ""),
        *[(None, "x" * 10**5)] * 2,
    ]
    occurrences_df = spelling.extract_word_occurrences(
        with_conflicting_columns(create_df(spark, rows))
    )
    first_doc_words = [
        (1, word) for word in ("Écoliers", "stations", "straße×en", "abcdefg")
    ]
    assert to_sorted_rows(occurrences_df) == to_sorted_rows(first_doc_words + rows[3:])


def test_handles_empty_input(spark):
    assert (
        spelling.group_spellings(
            spelling.extract_word_occurrences(create_df(spark, []))
        ).collect()
        == []
    )


def test_min_ratio_must_exceed_one(spark):
    with pytest.raises(ValueError, match="min_ratio"):
        spelling.group_spellings(make_occurrences_df(spark, {"a": 1}), min_ratio=1)


def test_job_matches_reference_sql(spark):
    tables_dir = get_shared_tables_dir("sf0.01")
    expected = run_reference_query(
        statements.SPELLING_VARIANTS_SQL, tables_dir, "documents"
    )
    assert to_sorted_rows(
        jobs.spelling_variants(spark, tables_dir)
    ) == expected and any(row[1] for row in expected)
