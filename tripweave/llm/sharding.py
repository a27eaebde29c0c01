"""Partition a corpus into equal shards that co-locate linked documents, using balanced label propagation.

Based on Ugander and Backstrom, "Balanced Label Propagation for Partitioning Massive Graphs" (2013). Each pass proposes
moving documents to the shard that holds most of their neighbours, and quotas approve as many moves as the shard
capacities allow, largest gain first. The first pass seeds each shard with one of the highest-degree documents, so
the shards still have capacity for their neighbours. Documents it leaves unassigned are distributed round-robin before
the later passes. Unlinked documents fill the remaining capacity. This module uses only built-in DataFrame functions.
"""

from itertools import accumulate, groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    desc,
    from_json,
    get,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    row_number,
    some,
    stack,
    struct,
    when,
    xxhash64,
)

from tripweave.llm.rows import rank_in_hash_order, merge_result_columns
from tripweave.scaling.joins import lookup_join
from tripweave.scaling.scratch import LoopState, materialize

# Sentinel for documents not yet assigned to a shard.
_UNASSIGNED_SHARD = -1


def link_by_equal_key(
    documents: DataFrame, key: Column, max_group: int, star_size: int | None = None
) -> DataFrame:
    """Link documents with the same ``key`` in a star graph, from each one (``src``) to the minimum id (``dst``).

    A star larger than ``max_group`` would not fit in a shard, and nothing would keep the overflow together. Such
    a group is instead split into a chain of stars of ``star_size`` (default ``max_group``), each linked to the previous
    one. In both cases all members of a group are connected. Rows with a null key or id produce no links.
    """
    keyed = documents.select(col("doc_id").alias("src"), key.alias("key")).dropna()
    groups = keyed.groupBy("key").agg(
        F.count("*").alias("members"), F.min("src").alias("dst")
    )
    members = materialize(
        lookup_join(keyed, materialize(groups.where(col("members") > 1)), ["key"])
    )
    links = members.where(col("members") <= max_group)
    oversized = members.where(col("members") > max_group)
    if not oversized.isEmpty():
        ranked = rank_in_hash_order(oversized, ["key"], xxhash64("src"))
        stars = materialize(
            ranked.selectExpr(
                "src", "key", f"(place - 1) DIV {star_size or max_group} AS star"
            )
        )
        centres = stars.groupBy("key", "star").agg(F.min("src").alias("dst"))
        chained = stars.union(centres.select("dst", "key", col("star") - 1))
        links = links.unionByName(
            lookup_join(chained, centres, ["key", "star"]), allowMissingColumns=True
        )
    return links.where(col("src") != col("dst")).select("src", "dst")


def _shard_array_literal(values: list[int]) -> Column:
    return from_json(lit(str(values)), "array<bigint>")


def _count_below(sorted_array: Column, size: int, value: Column) -> Column:
    """Count the elements less than ``value`` in an ascending array of length ``size``, using binary search."""

    def advance(count: Column, step: Column) -> Column:
        return when(
            get(sorted_array, count + step - 1) < value, count + step
        ).otherwise(count)

    return aggregate(
        lit([1 << bit for bit in reversed(range(size.bit_length()))]), lit(0), advance
    )


def _build_edges(documents: DataFrame, links: DataFrame) -> DataFrame:
    """Build a deduplicated, symmetric edge list from the links whose endpoints each match exactly one row."""
    unique_ids = (
        documents.groupBy("doc_id")
        .agg(F.count("*").alias("n"))
        .where(col("n") == 1)
        .drop("n")
    )
    edges = links.select("src", "dst").where(col("src") != col("dst"))
    for endpoint in ("src", "dst"):
        edges = lookup_join(edges, unique_ids.toDF(endpoint), [endpoint])
    return edges.select(
        stack(lit(2), "src", "dst", "dst", "src").alias("doc_id", "neighbour")
    ).distinct()


def _round_robin_shard(rank: Column, free_slots: list[int]) -> Column:
    """Map each 1-based ``rank`` to a shard in round-robin order until the shards' ``free_slots`` are used up.

    Shards are filled in tiers: those with less than half the maximum free capacity only after the others are full,
    then those with less than a quarter, and so on, because a document also needs capacity for its neighbours.
    """
    order = sorted(range(len(free_slots)), key=free_slots.__getitem__, reverse=True)
    max_free = max(free_slots)
    # Each segment of ranks is shared by the shards at consecutive positions of ``order``.
    offsets, shard_counts, lengths = [], [], []
    for _, tier in groupby(
        range(len(order)),
        lambda position: (max_free // max(1, free_slots[order[position]])).bit_length(),
    ):
        positions, filled = list(tier), 0
        for count, position in reversed(list(enumerate(positions, start=1))):
            offsets.append(positions[0])
            shard_counts.append(count)
            lengths.append(count * (free_slots[order[position]] - filled))
            filled = free_slots[order[position]]
    segment_ends = _shard_array_literal(list(accumulate(lengths)))
    segment = _count_below(segment_ends, len(lengths), rank)
    cycle_index = pmod(
        rank - 1 - segment_ends[segment], _shard_array_literal(shard_counts)[segment]
    )
    return _shard_array_literal(order)[
        _shard_array_literal(offsets)[segment] + cycle_index
    ].cast("int")


def _get_shard_loads(labels: DataFrame, n_shards: int) -> list[int]:
    counts = dict(labels.groupBy("shard").count().collect())
    return [counts.get(shard, 0) for shard in range(n_shards)]


def _propose_moves(
    edges: DataFrame, labels: DataFrame, number: int | None
) -> DataFrame:
    """Return each linked document's ``shard`` and its best move's ``gain``, with the ``target`` if it may move now.

    Neighbours that move simultaneously would only swap shards. To avoid this, documents whose neighbours mostly have
    smaller ids move in even passes and the others in odd ones. In the initial pass (``number`` is None), all may move.
    """
    neighbour_labels = lookup_join(
        edges, labels.toDF("neighbour", "shard"), ["neighbour"]
    ).select(
        "doc_id",
        "shard",
        when(col("neighbour") < col("doc_id"), 1).otherwise(-1).alias("side"),
    )
    votes = (
        neighbour_labels.unionByName(labels.withColumn("side", lit(0)))
        .groupBy("doc_id", "shard")
        .agg(
            F.sum(F.abs("side")).alias("links"),
            F.sum("side").alias("side"),
            some(col("side") == 0).alias("home"),
        )
    )
    best_moves = votes.groupBy("doc_id").agg(
        F.max(when(col("home"), col("shard"))).alias("shard"),
        max_by("shard", struct("links", xxhash64("shard", lit(number)))).alias(
            "target"
        ),
        (F.max("links") - F.max(when(col("home"), col("links")))).alias("gain"),
        F.sum("side").alias("side"),
    )
    should_move = col("gain") > 0
    if number is not None:
        side = when(col("side") == 0, xxhash64("doc_id", lit(number // 2))).otherwise(
            col("side")
        )
        should_move &= (side > 0) == (number % 2 == 0)
    return best_moves.select(
        "doc_id", "shard", when(should_move, col("target")).alias("target"), "gain"
    )


def _get_loads_and_demand(
    proposals: DataFrame, n_shards: int
) -> tuple[list[int], list[int]]:
    """Count the linked documents in each shard and the proposed moves into it."""
    counts = [[0] * n_shards, [0] * n_shards]
    endpoints = proposals.select(
        posexplode(array("shard", "target")).alias("end", "shard")
    )
    for endpoint, shard, count in (
        endpoints.where(col("shard") != _UNASSIGNED_SHARD)
        .groupBy("end", "shard")
        .count()
        .collect()
    ):
        counts[endpoint][shard] = count
    return counts[0], counts[1]


def _compute_move_quotas(proposals: DataFrame, free_slots: list[int]) -> DataFrame:
    """Compute the move quota per ``shard`` and ``target``: reciprocal swaps plus a share of the free capacity."""
    demand = (
        proposals.where(col("target").isNotNull())
        .groupBy("shard", "target")
        .agg(F.count("*").alias("asked"))
    )
    pair_window = Window.partitionBy(
        least("shard", "target"), greatest("shard", "target")
    )
    demand = demand.withColumn(
        "traded",
        when(
            F.count("*").over(pair_window) == 2, F.min("asked").over(pair_window)
        ).otherwise(0),
    )
    net_demand = col("asked") - col("traded")
    prior_demand = (
        F.sum(net_demand).over(Window.partitionBy("target").orderBy("shard"))
        - net_demand
    )
    available = greatest(
        _shard_array_literal(free_slots)[col("target")] - prior_demand, lit(0)
    )
    quotas = demand.select(
        "shard", "target", (col("traded") + least(net_demand, available)).alias("quota")
    )
    return quotas.where(col("quota") > 0)


def _enforce_quotas(proposals: DataFrame, quotas: DataFrame) -> DataFrame:
    """Clear the ``target`` of proposals that exceed their quota, smallest gain first."""
    moves = proposals.where(col("target").isNotNull())
    ranked = rank_in_hash_order(
        moves, ["shard", "target"], xxhash64("doc_id"), -col("gain")
    )
    with_quotas = lookup_join(
        ranked, quotas, ["shard", "target"], "left", spread_by=["doc_id"]
    )
    capped = with_quotas.withColumn(
        "target", when(col("place") <= col("quota"), col("target"))
    )
    return proposals.where(col("target").isNull()).unionByName(
        capped.select(*proposals.columns)
    )


def _approve_moves(proposals: DataFrame, capacities: list[int]) -> DataFrame | None:
    """Return the materialized proposals with over-quota moves cleared, or None if no moves remain."""
    loads, demand = _get_loads_and_demand(proposals, len(capacities))
    free_slots = [capacity - load for capacity, load in zip(capacities, loads)]
    if all(requested <= free for requested, free in zip(demand, free_slots)):
        return proposals if any(demand) else None
    quotas = materialize(_compute_move_quotas(proposals, free_slots))
    return None if quotas.isEmpty() else materialize(_enforce_quotas(proposals, quotas))


def _apply_moves(proposals: DataFrame) -> DataFrame:
    return proposals.select("doc_id", coalesce("target", "shard").alias("shard"))


def _initialize_labels(edges: DataFrame, capacities: list[int]) -> DataFrame:
    """Propagate once from the highest-degree documents, then assign the rest round-robin by descending degree."""
    degrees = materialize(
        edges.groupBy("doc_id").agg(F.count("*").alias("degree"), lit(0).alias("deck"))
    )
    degree_order = desc("degree"), xxhash64("doc_id")
    shard = row_number().over(Window.partitionBy("deck").orderBy(*degree_order)) - 1
    seeds = materialize(
        degrees.orderBy(*degree_order)
        .limit(len(capacities))
        .select("doc_id", shard.alias("shard"))
    )
    seed_edges = lookup_join(
        edges, seeds.toDF("neighbour", "shard"), ["neighbour"], "left_semi"
    )
    seed_edges = lookup_join(seed_edges, seeds, ["doc_id"], "left_anti")
    labels = seeds.union(seed_edges.select("doc_id", lit(_UNASSIGNED_SHARD)).distinct())
    proposals = materialize(_propose_moves(seed_edges, labels, number=None))
    assigned = _apply_moves(
        _approve_moves(proposals, capacities)
        or proposals.withColumn("target", col("shard"))
    )
    assigned = assigned.where(col("shard") != _UNASSIGNED_SHARD)

    free_slots = [
        capacity - load
        for capacity, load in zip(
            capacities, _get_shard_loads(assigned, len(capacities))
        )
    ]
    unassigned = lookup_join(degrees, assigned, ["doc_id"], "left_anti")
    ranked = rank_in_hash_order(
        unassigned, ["deck"], xxhash64("doc_id"), -col("degree")
    )
    return assigned.union(
        ranked.select("doc_id", _round_robin_shard(col("place"), free_slots))
    )


def _propagate_labels(
    edges: DataFrame, capacities: list[int], max_passes: int
) -> DataFrame:
    """Return each linked ``doc_id``'s ``shard`` after ``max_passes``, or once neither even nor odd passes move any.

    Each pass only re-evaluates documents that had a positive gain or whose neighbours moved in the previous pass.
    """
    state = LoopState()
    active_edges = edges
    last_move_pass = -1
    labels = state.store(_initialize_labels(edges, capacities))
    for pass_index in range(max_passes):
        proposals = state.store(_propose_moves(active_edges, labels, pass_index))
        labels = proposals.select("doc_id", "shard")
        active_ids = proposals.where(col("gain") > 0).select("doc_id")
        if pass_index - last_move_pass > 2 or active_ids.isEmpty():
            break
        if approved := _approve_moves(proposals, capacities):
            labels = _apply_moves(approved)
            last_move_pass = pass_index
            affected_edges = lookup_join(
                edges, approved.dropna(subset=["target"]), ["doc_id"], "left_semi"
            )
            active_ids = active_ids.union(affected_edges.select("neighbour"))
        active_edges = lookup_join(
            edges, materialize(active_ids.distinct()), ["doc_id"], "left_semi"
        )
    return labels


def shard_documents(
    documents: DataFrame, links: DataFrame, n_shards: int, *, max_passes: int = 20
) -> DataFrame:
    """Assign each document a ``shard`` and a 0-based ``slot`` within it, keeping the edge cut of ``links`` small.

    ``links`` holds id pairs as ``src`` and ``dst``; direction and duplicates are ignored. Shard row counts
    differ by at most one after any number of passes, even if that splits a group of linked documents.

    The text is not inspected. A row with a null or duplicate id is treated as unlinked but still gets its own
    slot, and links to null, duplicate or unknown ids are ignored. Ties are broken by hash, so the assignment is
    deterministic. Other columns are preserved, and empty input returns an empty result.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be positive")
    rows = documents.select("doc_id", struct("*").alias("row"))
    base_size, remainder = divmod(rows.count(), n_shards)
    capacities = [base_size + (shard < remainder) for shard in range(n_shards)]
    labels = _propagate_labels(
        materialize(_build_edges(rows, links)), capacities, max_passes
    )

    cumulative_free = _shard_array_literal(
        list(
            accumulate(
                size - load
                for size, load in zip(capacities, _get_shard_loads(labels, n_shards))
            )
        )
    )
    labelled = lookup_join(rows, labels.toDF("doc_id", "label"), ["doc_id"], "left")
    ranked = rank_in_hash_order(labelled, ["label"], xxhash64("doc_id"))
    # Unlinked rows are ranked as a single group and fill the remaining slots of each shard in order.
    rank = col("place")
    shard = coalesce("label", _count_below(cumulative_free, n_shards, rank))
    unlinked_slot = (
        _shard_array_literal(capacities)[col("shard")]
        - 1
        - (cumulative_free[col("shard")] - rank)
    )
    slot = when(col("label").isNull(), unlinked_slot).otherwise(rank - 1)
    return merge_result_columns(
        ranked.withColumn("shard", shard).withColumn("slot", slot), "shard", "slot"
    )
