"""Test that shards are balanced with contiguous slots on any graph, and linked documents are co-located when they fit."""

import random
import re
import zlib
from collections import defaultdict
from itertools import combinations, permutations

import pytest
from pyspark.sql.functions import col

from tests.brute_force import connected_components
from tests.llm.corpora import (
    to_sorted_rows,
    create_df,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.plan_checks import get_physical_plan
from tests.support import read_rows, get_shared_tables_dir
from tripweave.llm import jobs
from tripweave.llm.sharding import link_by_equal_key, shard_documents

EDGES_SCHEMA = "src bigint, dst bigint"


def assert_balanced_shards(rows, n_shards):
    slots_by_shard = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(n_shards)
    ]
    assert sum(map(len, slots_by_shard)) == len(rows)
    assert max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)


def count_cut_edges(rows, edges):
    shard_by_id = {row.doc_id: row.shard for row in rows}
    return sum(shard_by_id[src] != shard_by_id[dst] for src, dst in edges)


def test_full_shards_swap_documents_to_reduce_edge_cut(spark):
    rng = random.Random(5)
    edges = [
        (src, dst)
        for src in range(120)
        for dst in range(src % 4, src, 4)
        if rng.random() < 0.5
    ]
    documents = spark.range(120).toDF("doc_id")
    initial_rows, refined_rows = (
        shard_documents(
            documents, create_df(spark, edges, EDGES_SCHEMA), 4, max_passes=n
        ).collect()
        for n in (0, 8)
    )
    assert_balanced_shards(initial_rows, 4)
    assert_balanced_shards(refined_rows, 4)
    assert count_cut_edges(refined_rows, edges) < 0.5 * count_cut_edges(
        initial_rows, edges
    )


def test_oversized_group_fills_shard_without_exceeding_capacity(as_if_large):
    edges = [(leaf, 0) for leaf in range(1, 70)] + [(100, 101), (102, 101)]
    rows = shard_documents(
        as_if_large.range(200).toDF("doc_id"),
        create_df(as_if_large, edges, EDGES_SCHEMA),
        5,
    ).collect()
    assert_balanced_shards(rows, 5)
    assert 30 <= count_cut_edges(rows, edges) <= 33


@pytest.mark.parametrize("n_shards", [1, 7, 300])
def test_edge_case_rows_each_get_a_slot(spark, n_shards):
    documents = with_conflicting_columns(create_df(spark, make_edge_case_documents()))
    edges = link_by_equal_key(documents, col("text"), 3).union(
        create_df(spark, [(1, 2), (None, -7), (-7, -7)], EDGES_SCHEMA)
    )
    rows = shard_documents(documents, edges, n_shards, max_passes=2).collect()
    assert to_sorted_rows((row.doc_id, row.text) for row in rows) == to_sorted_rows(
        make_edge_case_documents()
    )
    assert {row.label for row in rows} == {"mine"}
    assert_balanced_shards(rows, n_shards)


def test_handles_empty_input(spark):
    assert (
        shard_documents(
            create_df(spark, []), create_df(spark, [], EDGES_SCHEMA), 3
        ).collect()
        == []
    )


def test_job_colocates_duplicate_texts_without_python_udfs(spark):
    tables_dir = get_shared_tables_dir("sf0.01")
    text_by_id = {
        row["doc_id"]: row["text"].encode()
        for row in read_rows(tables_dir, "documents")
    }
    sharded_df = jobs.balanced_shards(spark, tables_dir)
    assert not re.search(
        "Python|Pandas|Arrow|ExistingRDD", get_physical_plan(sharded_df)
    )
    rows = sharded_df.collect()
    assert_balanced_shards(rows, 40)
    assert to_sorted_rows(row[:4] for row in rows) == to_sorted_rows(
        (doc_id, len(text) + 16, zlib.crc32(text), "rows")
        for doc_id, text in text_by_id.items()
    )
    shards_by_text = defaultdict(set)
    for row in rows:
        shards_by_text[text_by_id[row.doc_id]].add(row.shard)
    assert (
        len(shards_by_text) < len(text_by_id)
        and max(map(len, shards_by_text.values())) == 1
    )


def test_group_is_split_only_if_it_exceeds_shard_capacity(spark, tmp_path):
    group_sizes = {
        "fills the largest shard": 101,
        "nearly fills one": 90,
        "fills two": 199,
    }
    texts = [text for text, size in group_sizes.items() for _ in range(size)]
    texts += [f"pair {i // 2}" for i in range(80)] + [f"single {i}" for i in range(131)]
    create_df(spark, list(enumerate(texts))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = jobs.balanced_shards(spark, str(tmp_path), 6).collect()
    assert_balanced_shards(rows, 6)
    shards_by_text = defaultdict(set)
    for row in rows:
        shards_by_text[texts[row.doc_id]].add(row.shard)
    assert {
        text: len(shards) for text, shards in shards_by_text.items() if len(shards) > 1
    } == {"fills two": 2}


def test_linked_documents_spill_into_large_star_shard_when_other_shards_are_full(spark):
    star_edges = [(leaf, 0) for leaf in range(1, 18)]
    pair_edges = [(src, src + 1) for src in range(18, 60, 2)]
    rows = shard_documents(
        spark.range(60).toDF("doc_id"),
        create_df(spark, star_edges + pair_edges, EDGES_SCHEMA),
        3,
        max_passes=2,
    ).collect()
    assert_balanced_shards(rows, 3)
    assert count_cut_edges(rows, star_edges) == 0


def test_large_group_split_into_stars_stays_connected(spark):
    edges = link_by_equal_key(
        spark.range(25).toDF("doc_id"), col("doc_id") < 23, max_group=5
    ).collect()
    assert len(edges) == 23 and connected_components(range(25), edges) == {
        frozenset(range(23)),
        frozenset([23, 24]),
    }


@pytest.mark.parametrize(
    "cliques",
    [["012", "345", "678", "23", "56"], ["01", "02", "34", "45", "67"]],
    ids=["chained triangles", "stars and a pair"],
)
def test_edge_cut_matches_brute_force_minimum(spark, cliques):
    edges = [pair for clique in cliques for pair in combinations(map(int, clique), 2)]
    min_cut = min(
        sum(assignment[src] != assignment[dst] for src, dst in edges)
        for assignment in set(permutations("aaabbbccc"))
    )
    rows = shard_documents(
        spark.range(9).toDF("doc_id"), create_df(spark, edges, EDGES_SCHEMA), 3
    ).collect()
    assert_balanced_shards(rows, 3)
    assert count_cut_edges(rows, edges) == min_cut
