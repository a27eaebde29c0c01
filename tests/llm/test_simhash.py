"""Test SimHash near-duplicate groups against an all-pairs comparison of fingerprints."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpora import (
    to_sorted_rows,
    create_df,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import read_rows, get_shared_tables_dir
from tripweave.llm import jobs, simhash
from tripweave.llm.kernels.bit_slices import find_near_pairs


def fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, 1))
        if words
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def groups(rows, max_distance):
    fingerprints = [fingerprint(text) for _, text in rows]
    for (doc_id, _), doc_fingerprint in zip(rows, fingerprints):
        visited, frontier = set(), {doc_fingerprint}
        while frontier:
            visited |= frontier
            frontier = {
                candidate
                for candidate in fingerprints
                for current in frontier
                if (current ^ candidate).bit_count() <= max_distance
            } - visited
        member_ids = [
            member_id
            for (member_id, _), value in zip(rows, fingerprints)
            if value in visited and member_id is not None
        ]
        yield doc_id, doc_fingerprint, min(member_ids, default=None)


def collect_unsigned_fingerprints(df):
    return to_sorted_rows(
        (doc_id, value % 2**64, component) for doc_id, value, component in df.collect()
    )


def test_groups_match_brute_force_on_edge_case_rows(spark):
    rows = [*make_edge_case_documents(), (1, generate_text(random.Random(4), 70_000))]
    assert collect_unsigned_fingerprints(
        simhash.find_near_duplicate_groups(
            with_conflicting_columns(create_df(spark, rows))
        )
    ) == to_sorted_rows(groups(rows, 3))


def test_groups_match_brute_force_with_skewed_buckets_and_long_chains(as_if_large):
    rows = make_edge_case_documents(seed=1)
    result_df = simhash.find_near_duplicate_groups(
        create_df(as_if_large, rows), max_distance=12, tile_rows=6
    )
    assert collect_unsigned_fingerprints(result_df) == to_sorted_rows(groups(rows, 12))


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = make_edge_case_documents()
    documents = with_conflicting_columns(create_df(spark, rows))
    deduplicated = simhash.drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    deduplicated = to_sorted_rows(deduplicated.select("doc_id", "text"))
    assert max(Counter(deduplicated).values()) == 1 and set(deduplicated) <= set(rows)
    assert {doc_id for doc_id, _ in deduplicated} == {
        component for _, _, component in groups(rows, 3)
    }
    assert all(doc_id == component for doc_id, _, component in groups(deduplicated, 3))


def test_handles_empty_input(spark):
    assert simhash.find_near_duplicate_groups(create_df(spark, [])).collect() == []


def test_job_returns_hex_fingerprints(spark):
    tables_dir = get_shared_tables_dir("sf0.001")
    rows = [(row["doc_id"], row["text"]) for row in read_rows(tables_dir, "documents")]
    expected = [
        (doc_id, f"{value:016x}", component)
        for doc_id, value, component in groups(rows, 3)
    ]
    assert to_sorted_rows(jobs.near_copies(spark, tables_dir)) == to_sorted_rows(
        expected
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 9])
def test_bit_sliced_hamming_search_matches_brute_force(radius):
    rng = random.Random(radius)
    cluster_centers = [rng.getrandbits(64) for _ in range(3)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(6)))
        for _ in range(300)
    )
    fingerprints = [rng.choice(cluster_centers) ^ flip_mask for flip_mask in flip_masks]
    starts, ends = np.sort([rng.choices(range(301), k=2) for _ in fingerprints]).T
    fingerprint_array = np.array(fingerprints, np.uint64)
    batches = find_near_pairs(
        fingerprint_array, fingerprint_array, starts, ends, radius
    )
    assert sorted(
        pair for left, right in batches for pair in zip(left.tolist(), right.tolist())
    ) == sorted(
        (query, candidate)
        for query, start, end in zip(fingerprints, starts, ends)
        for candidate in fingerprints[start:end]
        if (query ^ candidate).bit_count() <= radius
    )


@pytest.mark.parametrize("count, tables", [(10**6, 4), (10**9, 10), (10**11, 20)])
def test_near_duplicate_fingerprints_share_a_bucket_at_every_corpus_size(count, tables):
    masks = simhash.bucket_masks(3, count)
    rng = random.Random(0)
    assert len(masks) == tables
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 3))
        assert any(not flipped_bits & mask for mask in masks)
