"""Test that content signatures produce the same duplicate groups as full-text comparison."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import col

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
from tripweave.llm.exact_dedup import (
    ChunkingConfig,
    find_duplicate_groups,
    drop_exact_duplicates,
    compute_content_signatures,
)

LONG_TEXT = generate_text(random.Random(1), 60_000)
ROWS = [
    *make_edge_case_documents(),
    *enumerate(
        [
            LONG_TEXT,
            LONG_TEXT.replace(" ", "\n "),
            LONG_TEXT + ".",
            LONG_TEXT[:-1] + "?",
            "tie a",
            "tie\tb",
            "tiea ",
            "tie b",
        ]
    ),
    (None, "tie\na"),
]


def brute_force_duplicate_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[b"".join((text or "").encode().split())].append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    return to_sorted_rows(
        (doc_id, min(members)[2], len(members), rank == 0, sha256(content).hexdigest())
        for content, members in groups.items()
        for rank, (_, _, doc_id) in enumerate(sorted(members))
    )


def test_duplicate_groups_match_full_text_comparison(spark, as_if_large):
    for session in (spark, as_if_large):
        assert to_sorted_rows(
            find_duplicate_groups(with_conflicting_columns(create_df(session, ROWS)))
        ) == brute_force_duplicate_groups(ROWS)


def test_handles_chunk_hash_collisions(spark):
    collision_config = ChunkingConfig(
        min_bytes=4, max_bytes=32, anchor_bytes=3, hash_bits=1
    )
    rows = [
        *make_edge_case_documents(),
        *enumerate(["a" * 32 + "b" * 32, "b" * 32 + "a" * 32, *"abcdefab"]),
    ]
    assert to_sorted_rows(
        find_duplicate_groups(create_df(spark, rows), chunking=collision_config)
    ) == brute_force_duplicate_groups(rows)


def test_compares_invalid_utf8_as_raw_bytes(spark):
    # Synthetic corruption: two different invalid bytes that would both decode to U+FFFD.
    df = create_df(
        spark,
        [(1, b"a\xff"), (2, b"a\xfe"), (3, b"a \xff")],
        "doc_id bigint, text binary",
    )
    groups = find_duplicate_groups(df.withColumn("text", col("text").cast("string")))
    assert to_sorted_rows(groups.select("doc_id", "keep_id")) == [
        (1, 3),
        (2, 2),
        (3, 3),
    ]


@pytest.mark.parametrize(
    "letters", [range(0x61, 0x7B), range(0x4E00, 0x5600)], ids=["latin", "chinese"]
)
def test_insertion_changes_only_nearby_chunks(spark, letters):
    text = "".join(map(chr, random.Random(0).choices(letters, k=100_000)))
    signatures = compute_content_signatures(
        create_df(spark, [(1, text), (2, "new" + text)])
    ).collect()
    chunks_a, chunks_b = (set(row.recipe) for row in signatures)
    assert len(text.encode()) / 4096 < len(chunks_a) < len(text.encode()) / 512
    assert len(chunks_a ^ chunks_b) <= 4


def test_deduplication_keeps_one_unchanged_row_per_group(spark):
    documents = with_conflicting_columns(create_df(spark, ROWS))
    deduplicated_df = drop_exact_duplicates(documents)
    rows = deduplicated_df.collect()
    assert deduplicated_df.dtypes == documents.dtypes and set(rows) <= set(
        documents.collect()
    )
    assert to_sorted_rows((row.doc_id,) for row in rows) == to_sorted_rows(
        row[:1] for row in brute_force_duplicate_groups(ROWS) if row[3]
    )


def test_supports_whitespace_sensitive_comparison(spark):
    groups = find_duplicate_groups(
        create_df(spark, [(1, "a b"), (2, "ab"), (3, "a b")]), ignored=""
    )
    assert to_sorted_rows(groups.select("doc_id", "keep_id")) == [
        (1, 1),
        (2, 2),
        (3, 1),
    ]


def test_empty_table_returns_no_groups(spark):
    assert find_duplicate_groups(create_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    "sizes",
    [{"min_bytes": 4}, {"max_bytes": 100}, {"anchor_bytes": 0}, {"hash_bits": 65}],
)
def test_rejects_invalid_chunking_config(sizes):
    with pytest.raises(ValueError):
        ChunkingConfig(**sizes)


def test_job_matches_reference_sql(spark):
    tables_dir = get_shared_tables_dir("sf0.01")
    assert to_sorted_rows(jobs.exact_copies(spark, tables_dir)) == run_reference_query(
        statements.EXACT_DUPLICATES_SQL, tables_dir, "documents"
    )
