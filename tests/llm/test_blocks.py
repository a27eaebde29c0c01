"""Test that blocks stay near their target size when duplicates of one row, including its ID, skew the corpus."""

import random
from collections import Counter

import pytest

from tests.llm.corpora import to_sorted_rows, create_df, generate_text
from tripweave.llm.blocks import PartitionedCorpus
from tripweave.llm.substring_dedup import remove_repeated_words
from tripweave.llm.suffix_dedup import remove_repeated_bytes

BLOCK_BYTES = 20_000
PASSAGE, REST = (generate_text(random.Random(seed), 20) for seed in range(2))
ROW_COUNTS = {
    (1, PASSAGE): 1,
    (2, f"{PASSAGE} {REST}"): 601,
    (3, REST): 2,
    (None, None): 5000,
}
ROWS = list(Counter(ROW_COUNTS).elements())


@pytest.mark.parametrize("session", ["spark", "as_if_large"])
def test_duplicate_rows_are_preserved_and_distributed_across_blocks(request, session):
    partitioned_rows = PartitionedCorpus.of(
        create_df(request.getfixturevalue(session), ROWS), BLOCK_BYTES
    ).rows.collect()
    assert (
        Counter(
            (doc_id, text and text.decode()) for doc_id, text, _ in partitioned_rows
        )
        == ROW_COUNTS
    )
    block_sizes = Counter()
    for _, text, block in partitioned_rows:
        block_sizes[block] += len(text or b"") + 16
    assert max(block_sizes.values()) < 2 * BLOCK_BYTES


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_words])
def test_duplicates_across_blocks_match_single_row_result(spark, remove):
    def get_removed_counts(rows):
        return (
            remove(create_df(spark, rows), block_bytes=BLOCK_BYTES)
            .select("doc_id", "n_removed")
            .collect()
        )

    baseline = dict(get_removed_counts(list(ROW_COUNTS)))
    assert baseline[1] == 0 < min(baseline[2], baseline[3])
    assert to_sorted_rows(get_removed_counts(ROWS)) == to_sorted_rows(
        (doc_id, baseline[doc_id]) for doc_id, _ in ROWS
    )
