"""Test that pipeline stages preserve the input schema, handle edge-case and empty input, and run end to end."""

import random
from collections import Counter
from itertools import groupby

from pyspark.sql.functions import col, when

import corpus_pipeline
from tests.llm.corpora import (
    to_sorted_rows,
    create_df,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import read_rows, get_shared_tables_dir
from tripweave.llm import jobs
from tripweave.llm.mixing import BLOCK_SIZE
from tripweave.llm.token_files import read_tokens
from tripweave.scaling.scratch import materialize

*FILTERS, (_, WRITE) = corpus_pipeline.STAGES


def test_every_stage_handles_edge_case_rows(spark):
    tables_dir = get_shared_tables_dir("sf0.001")
    source_col = when(col("doc_id") % 3 == 0, "one").when(col("doc_id") % 3 == 1, "two")
    rows = [*make_edge_case_documents(), (3, generate_text(random.Random(8), 50_000))]
    docs = materialize(
        with_conflicting_columns(create_df(spark, rows)).withColumn(
            "source", source_col
        )
    )
    for name, stage in FILTERS:
        filtered_df = stage(spark, docs, tables_dir)
        assert filtered_df.dtypes == docs.dtypes, name
        assert set() < set(filtered_df.collect()) <= set(docs.collect()), name
    assert WRITE(spark, docs, tables_dir).count() == len(rows)


def test_every_stage_handles_empty_input(spark):
    docs = create_df(spark, [], "doc_id bigint, text string, source string")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, get_shared_tables_dir("sf0.001")).collect() == []


def test_pipeline_writes_only_quality_filtered_deduplicated_and_decontaminated_documents(
    spark, tmp_path
):
    tables_dir = get_shared_tables_dir("sf0.01")
    written_rows = (
        corpus_pipeline.run(spark, tables_dir, str(tmp_path))
        .orderBy("start")
        .select("doc_id")
        .collect()
    )
    assert to_sorted_rows(
        read_tokens(spark, str(tmp_path)).select("doc_id")
    ) == to_sorted_rows(written_rows)

    high_quality_ids = {
        row.doc_id
        for row in jobs.quality_verdicts(spark, tables_dir).where("kept").collect()
    }
    contaminated_ids = {
        row.doc_id
        for row in jobs.benchmark_leaks(spark, tables_dir)
        .where("contaminated")
        .collect()
    }
    fingerprints = {
        row.doc_id: int(row.fingerprint, 16)
        for row in jobs.near_copies(spark, tables_dir).collect()
    }
    written_ids = {row.doc_id for row in written_rows}
    assert written_ids <= high_quality_ids - contaminated_ids and len(
        written_ids
    ) > 0.75 * len(high_quality_ids)
    assert all(
        (fingerprints[left] ^ fingerprints[right]).bit_count() > 3
        for left in written_ids
        for right in written_ids
        if left < right
    )

    # The output is in mixture order: each block has a single source, and every source appears before any repeats.
    source_by_id = {
        row["doc_id"]: row["source"] for row in read_rows(tables_dir, "documents")
    }
    blocks = [
        (source, len(list(block)))
        for source, block in groupby(source_by_id[row.doc_id] for row in written_rows)
    ]
    assert sorted(blocks[:20]) == [
        (source, BLOCK_SIZE) for source in sorted(set(source_by_id.values()))
    ]


def test_pipeline_accepts_target_weights_and_epochs(spark):
    tables_dir = get_shared_tables_dir("sf0.001")
    source_by_id = {
        row["doc_id"]: row["source"] for row in read_rows(tables_dir, "documents")
    }
    written_rows = corpus_pipeline.run(
        spark, tables_dir, weights={"src1": 3, "src2": 1}, epochs=6
    ).collect()
    doc_counts = Counter(row.doc_id for row in written_rows)
    assert {source_by_id[doc_id] for doc_id in doc_counts} == {"src1", "src2"}
    assert all(
        (count == 6) == (source_by_id[doc_id] == "src1")
        for doc_id, count in doc_counts.items()
    )
