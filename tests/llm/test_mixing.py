"""Test source mixing against a sequential earliest-deadline-first reference schedule."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import count
from math import ceil, floor

import pytest
from pyspark.sql.functions import col, when

from tests.llm.corpora import to_sorted_rows, create_df, with_conflicting_columns
from tests.plan_checks import get_physical_plan
from tests.support import read_rows, get_shared_tables_dir
from tripweave.llm import jobs, mixing
from tripweave.scaling.scratch import materialize

SOURCES_SCHEMA = "doc_id bigint, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def make_corpus_df(spark, sizes):
    return create_df(
        spark,
        list(enumerate(source for source, size in sizes.items() for _ in range(size))),
        SOURCES_SCHEMA,
    )


def make_weights_df(spark, weights):
    return create_df(
        spark,
        [(source, float(weight)) for source, weight in weights.items()],
        WEIGHTS_SCHEMA,
    )


def schedule_sequentially(weights, block_counts):
    """Yield (slot, source, block) tuples until the next source to schedule is exhausted."""
    shares = {
        source: Fraction(weight, sum(weights.values()))
        for source, weight in weights.items()
    }
    scheduled_counts = Counter()
    for slot in count():
        eligible_sources = [
            source
            for source, share in shares.items()
            if floor(scheduled_counts[source] / share) <= slot
        ]
        source = min(
            eligible_sources,
            key=lambda source: (
                ceil((scheduled_counts[source] + 1) / shares[source]),
                source or "",
            ),
        )
        if scheduled_counts[source] == block_counts[source]:
            return
        yield slot, source, scheduled_counts[source]
        scheduled_counts[source] += 1


def assert_proportional_schedule(rows):
    slots = sorted({(row.slot, row.source, row.weight) for row in rows if row.selected})
    assert [slot for slot, _, _ in slots] == list(range(len(slots)))
    assert all(row.release <= row.slot < row.deadline for row in rows if row.selected)
    shares = {source: weight for _, source, weight in slots}
    scheduled_counts = Counter()
    for slot, source, _ in slots:
        scheduled_counts[source] += 1
        assert all(
            abs(scheduled_counts[name] - share * (slot + 1)) < 1 - 1e-9
            for name, share in shares.items()
        )


@pytest.mark.parametrize("epochs", [1, 3])
def test_schedule_is_earliest_deadline_first(as_if_large, epochs):
    # Sorting by deadline alone would let the highest-weight source get several blocks ahead of its share.
    weights = {"web": 12, "books": 3, "code": 1, "law": 1, "news": 1, None: 1}
    sizes = {"web": 700, "books": 61, "code": 17, "law": 40, "news": 30, None: 25}
    documents = with_conflicting_columns(make_corpus_df(as_if_large, sizes))
    rows = mixing.schedule_sources(
        documents, make_weights_df(as_if_large, weights), 2, epochs=epochs
    ).collect()
    assert sorted(row.doc_id for row in rows) == sorted(
        list(range(sum(sizes.values()))) * epochs
    )
    assert max(Counter((row.source, row.block) for row in rows).values()) == 2
    block_counts = {source: ceil(size / 2) * epochs for source, size in sizes.items()}
    slots = {(row.slot, row.source, row.block) for row in rows if row.selected}
    assert sorted(slots) == list(schedule_sequentially(weights, block_counts))
    assert_proportional_schedule(rows)


def test_handles_fractional_weights_and_unweighted_or_empty_sources(spark):
    weights = make_weights_df(spark, {"a": 0.35, "b": 0.15, "off": 0, "absent": 0.5})
    documents = make_corpus_df(spark, {"a": 70, "b": 50, "off": 3, "unlisted": 2})
    rows = mixing.schedule_sources(documents, weights, 1, range_slots=100).collect()
    assert len(rows) == 125 and Counter(row.source for row in rows if row.selected) == {
        "a": 70,
        "b": 30,
    }
    assert_proportional_schedule(rows)


def test_low_weight_sources_each_get_a_slot(spark):
    sizes = {"main": 80} | {f"site{i}": 1 for i in range(20)}
    rows = mixing.schedule_sources(
        make_corpus_df(spark, sizes), make_weights_df(spark, sizes), 1, range_slots=10
    ).collect()
    assert sorted(row.slot for row in rows) == list(range(100))


def test_single_row_source_does_not_truncate_large_mixture(spark):
    documents = make_corpus_df(spark, {f"site{i}": 2000 for i in range(20)} | {None: 1})
    assert (
        mixing.mix_sources(documents, mixing.compute_capped_weights(documents)).count()
        == 40_001
    )


@pytest.mark.parametrize("seed", [1, 2])
def test_scheduling_by_slot_range_matches_sequential_schedule(spark, seed):
    rng = random.Random(seed)
    weights = {f"site{i}": rng.randint(1, 3 ** (i % 7)) for i in range(14)}
    sizes = {source: 2 * weight + 1 for source, weight in weights.items()}
    rows = mixing.schedule_sources(
        make_corpus_df(spark, sizes), make_weights_df(spark, weights), 1, range_slots=1
    ).collect()
    assert sorted(
        (row.slot, row.source, row.block) for row in rows if row.selected
    ) == list(schedule_sequentially(weights, sizes))


def test_near_zero_weight_does_not_affect_other_sources(spark):
    weights = make_weights_df(spark, {"main": 1, "trace": 1e-30})
    rows = mixing.schedule_sources(
        make_corpus_df(spark, {"main": 50, "trace": 3}), weights, 1
    ).collect()
    assert Counter(row.source for row in rows if row.selected) == {"main": 50}


def test_blocks_support_custom_size_column(spark):
    documents = make_corpus_df(spark, {"long": 30, "short": 300}).withColumn(
        "tokens", when(col("source") == "long", 10)
    )
    rows = mixing.schedule_sources(
        documents, make_weights_df(spark, {"long": 1, "short": 1}), 20, col("tokens")
    ).collect()
    assert Counter(row.slot for row in rows) == {
        slot: 20 if slot % 2 else 2 for slot in range(30)
    }


def test_capped_weights_downsample_only_the_largest_source(spark):
    rows = (
        [(None, "hot")] * 60
        + [(7, "small")] * 8
        + [(8, None)]
        + [(doc_id, "middle") for doc_id in range(20)]
    )
    documents = with_conflicting_columns(create_df(spark, rows, SOURCES_SCHEMA))
    mixture_df = mixing.mix_sources(documents, mixing.compute_capped_weights(documents))
    assert mixture_df.columns == documents.columns
    # The hot source gets six slots per period, plus the first slot of the next period before any source is exhausted.
    assert Counter(row.source for row in mixture_df.collect()) == {
        "hot": 28,
        "middle": 20,
        "small": 8,
        None: 1,
    }


def test_handles_empty_input_and_rejects_negative_weights(spark):
    empty_df = make_corpus_df(spark, {})
    single_row_df = make_corpus_df(spark, {"a": 1})
    assert (
        mixing.schedule_sources(
            empty_df, mixing.compute_capped_weights(empty_df)
        ).collect()
        == []
    )
    unweighted_df = mixing.schedule_sources(single_row_df, make_weights_df(spark, {}))
    assert to_sorted_rows(unweighted_df.select("slot", "selected")) == [(None, False)]
    with pytest.raises(ValueError, match="not negative"):
        mixing.schedule_sources(single_row_df, make_weights_df(spark, {"a": -1}))


def test_job_returns_every_document_without_python_udfs(spark):
    tables_dir = get_shared_tables_dir("sf0.01")
    schedule_df = jobs.source_schedule(spark, tables_dir)
    assert not re.search(
        "Python|Pandas|Arrow|ExistingRDD", get_physical_plan(schedule_df)
    )
    rows = schedule_df.collect()
    assert len(rows) == len(read_rows(tables_dir, "documents"))
    assert_proportional_schedule(rows)


def test_long_tail_of_small_sources_is_fully_retained(spark):
    sizes = {f"large{i}": 1000 for i in range(20)} | {
        f"small{i}": 1 for i in range(10_000)
    }
    documents = make_corpus_df(spark, sizes)
    mixture_df = mixing.mix_sources(documents, mixing.compute_capped_weights(documents))
    assert Counter(row.source for row in mixture_df.collect()) == sizes


def test_many_skewed_sources_stay_within_one_block_of_target_share(spark):
    weights = {f"site{rank}": 3000 // rank for rank in range(1, 301)}
    total_weight = sum(weights.values())
    rows = mixing.schedule_sources(
        make_corpus_df(spark, weights), make_weights_df(spark, weights), 1
    ).collect()
    assert sorted(row.slot for row in rows if row.selected) == list(range(total_weight))
    scheduled_counts = Counter()
    for row in sorted(rows, key=lambda row: row.slot):
        share = Fraction(weights[row.source], total_weight)
        prior_count = scheduled_counts[row.source]
        # A source is furthest behind its share just before one of its slots, and furthest ahead just after.
        assert (
            share * row.slot - prior_count < 1
            and prior_count + 1 - share * (row.slot + 1) < 1
        )
        assert (row.release, row.deadline) == (
            floor(prior_count / share),
            ceil((prior_count + 1) / share),
        )
        assert row.weight == pytest.approx(float(share))
        scheduled_counts[row.source] += 1


def test_mixture_matches_selected_rows_without_shuffling_all_texts(spark):
    documents = make_corpus_df(
        spark, {"a": 30, "b": 50, "c": 200, "unwanted": 5}
    ).withColumn("text", col("doc_id") * 2)
    weights = mixing.assign_target_weights(documents, {"a": 3, "unwanted": 0}, others=1)
    mixture_df = mixing.mix_sources(documents, weights, epochs=3, seed=7)
    schedule_df = mixing.schedule_sources(documents, weights, epochs=3, seed=7)
    assert get_physical_plan(mixture_df).count("Exchange hashpartitioning") == 1
    assert to_sorted_rows(mixture_df) == to_sorted_rows(
        schedule_df.where("selected").select(*documents.columns)
    )

    rows = mixing.interleave_sources(mixture_df).collect()
    assert to_sorted_rows(row[:-2] for row in rows) == to_sorted_rows(mixture_df)
    source_order = [
        source for _, source in sorted({(row.slot, row.source) for row in rows})
    ]
    assert len(source_order) == max(row.slot for row in rows) + 1
    shares = {
        name: count / len(source_order) for name, count in Counter(source_order).items()
    }
    assert all(
        abs(source_order[:end].count(name) - end * shares[name]) < 1
        for end in range(len(source_order))
        for name in shares
    )


def test_interleaving_fills_blocks_and_sorts_with_one_shuffle(spark):
    sizes = {"hot": 601, "web": 250, None: 38, "rare": 1}
    ordered_df = mixing.interleave_sources(
        materialize(make_corpus_df(spark, sizes))
    ).orderBy("stretch", "slot")
    assert re.findall(r"- Exchange (\w+)", get_physical_plan(ordered_df)) == [
        "rangepartitioning"
    ]
    rows = ordered_df.collect()
    assert sorted(row.doc_id for row in rows) == list(range(sum(sizes.values())))
    assert [row.slot for row in rows] == sorted(row.slot for row in rows)
    for source, size in sizes.items():
        n_full_blocks, remainder = divmod(size, mixing.BLOCK_SIZE)
        block_sizes = Counter(row.slot for row in rows if row.source == source)
        assert list(block_sizes.values()) == [mixing.BLOCK_SIZE] * n_full_blocks + [
            remainder
        ]


def test_job_accepts_target_weights(spark):
    rows = jobs.source_schedule(
        spark, get_shared_tables_dir("sf0.001"), "src1=5,src2=2,*=1", epochs=4
    ).collect()
    assert {
        (row.source, round(25 * row.weight)) for row in rows if row.weight > 0.05
    } == {("src1", 5), ("src2", 2)}
    assert_proportional_schedule(rows)
