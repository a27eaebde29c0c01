"""Graph algorithms as repeated joins. Edges run from ``src`` to ``dst``.

Each pass ends in a stored table, so plans stay short and a lost executor costs at most one pass.
"""

from collections.abc import Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    lit,
    nvl2,
    pandas_udf,
    stack,
    struct,
    when,
    xxhash64,
)

from tripweave.scaling.joins import lookup_join
from tripweave.scaling.scratch import LoopState, materialize
from tripweave.scaling.sizing import get_max_group_rows

ITERATIONS_PER_JOB = 5


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Each edge between two different nodes once in either direction."""
    proper = edges.where(col("src") != col("dst"))
    return proper.select(
        stack(lit(2), "src", "dst", "dst", "src").alias("src", "dst")
    ).distinct()


def relabel_nodes(rows: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace the nodes in a column by their leaders, where the two columns of ``leaders`` give one."""
    matched = lookup_join(rows, leaders.toDF(column, "leader"), [column], "left")
    return matched.withColumn(column, coalesce("leader", column)).drop("leader")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add to each ``node`` its ``component``, named after one member, and the component's ``size``.

    By randomised contraction (Bögeholz et al. 2020): each node joins whichever node within two edges
    hashes lowest, and the merged groups are the next pass's nodes. Long chains shrink by a constant
    factor per pass and stars vanish at once. A hub is only ever pre-aggregated or looked up.
    """
    state = LoopState()
    graph = state.store(symmetrize_edges(edges))
    mergers = []
    while not graph.isEmpty():
        ticket = struct(
            xxhash64("dst", lit(len(mergers))).alias("draw"), col("dst").alias("node")
        )
        with_loops = graph.select("src", explode(array("src", "dst")).alias("dst"))
        nearest = (
            with_loops.groupBy("src")
            .agg(F.min(ticket).alias("ticket"))
            .toDF("dst", "ticket")
        )
        offers = lookup_join(graph, nearest, ["dst"])
        leaders = materialize(
            offers.groupBy("src").agg(F.min("ticket")["node"].alias("leader"))
        )
        contracted = relabel_nodes(relabel_nodes(graph, "src", leaders), "dst", leaders)
        graph = state.store(contracted.where(col("src") != col("dst")).distinct())
        mergers.append(leaders)

    labelled = nodes.withColumn("component", col("node"))
    if mergers:
        # From the smallest table to the largest, so that the table of all nodes is shuffled only once.
        final = mergers.pop()
        for leaders in reversed(mergers):
            final = relabel_nodes(
                leaders.toDF("node", "component"), "component", final
            ).select("node", "component")
        labelled = materialize(relabel_nodes(labelled, "component", final))
    sizes = labelled.groupBy("component").agg(F.count("*").alias("size"))
    return lookup_join(labelled, sizes, ["component"])


def page_rank(
    edges: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    weight: str | None = None,
) -> DataFrame:
    """Each ``node``'s weighted PageRank ``score`` after a fixed number of iterations from equal scores.

    Every row of ``edges`` adds its ``weight`` column, or else 1; a row with a null ``dst`` only declares its node.
    Nodes without outgoing edges spread their score over all nodes.

    An iteration hands out evenly whatever did not arrive over an edge, so the result is a weighted sum
    of *waves*: an even spread, pushed along the edges 0, 1, 2... times. Waves need no global total, so
    several are pushed in one job, and their weights follow at the end from one sum per wave.
    """
    added = nvl2("dst", weight or lit(1), lit(0))
    weights = materialize(edges.groupBy("src", "dst").agg(F.sum(added).alias("weight")))
    totals = weights.groupBy("src").agg(F.sum("weight").alias("total"))
    share = (damping * col("weight") / col("total")).alias("share")
    links = materialize(
        lookup_join(weights.dropna(), totals, ["src"]).select("src", "dst", share)
    )

    nodes = (
        weights.select(explode(array("src", "dst")).alias("src")).dropna().distinct()
    )
    wave = nodes.withColumns({"mass": lit(1.0), "pushes": lit(0)})
    stored, pending = [], [wave]
    for pushes in range(1, iterations + 1):
        flows = lookup_join(links, wave, ["src"])
        wave = flows.groupBy(col("dst").alias("src")).agg(
            F.sum(col("mass") * col("share")).alias("mass"),
            (F.max("pushes") + 1).alias("pushes"),
        )
        pending.append(wave)
        if pushes % ITERATIONS_PER_JOB == 0 or pushes == iterations:
            stored.append(materialize(reduce(DataFrame.union, pending)))
            wave = stored[-1].where(col("pushes") == pushes)
            pending = []
    waves = reduce(DataFrame.union, stored + pending)

    masses = dict(waves.groupBy("pushes").sum("mass").collect())
    factors: list[float] = []
    for _ in range(iterations + 1):
        carried = sum(
            factor * masses.get(pushes, 0.0)
            for pushes, factor in enumerate(factors, start=1)
        )
        factors.insert(0, (1 - carried) / masses.get(0, 1.0))
    score = F.sum(col("mass") * lit(factors)[col("pushes")])
    return waves.groupBy(col("src").alias("node")).agg(score.alias("score"))


def _compute_depths_locally(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    # Nested, so that workers need not import this package.
    @pandas_udf("array<struct<node:string,depth:int>>")
    def depths(graphs: pd.Series) -> pd.Series:
        def layers(links) -> list[dict]:
            successors = {link["src"]: [] for link in links}
            waiting = dict.fromkeys(successors, 0)
            for link in links:
                if link["dst"] is not None:
                    successors[link["src"]].append(link["dst"])
                    waiting[link["dst"]] += 1
            depth = {node: 0 if count == 0 else None for node, count in waiting.items()}
            ready = [node for node, count in waiting.items() if count == 0]
            for node in ready:
                for successor in successors[node]:
                    waiting[successor] -= 1
                    if waiting[successor] == 0:
                        depth[successor] = depth[node] + 1
                        ready.append(successor)
            return [{"node": node, "depth": layer} for node, layer in depth.items()]

        return graphs.map(layers)

    graphs = edges.groupBy(*keys).agg(collect_list(struct("src", "dst")).alias("links"))
    return graphs.select(*keys, inline(depths("links")))


def find_chain_heads(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each ``node``'s ``head``, the nearest node at or before it without exactly one predecessor, and its ``steps``.

    Found by pointer jumping. On or after a cycle that nothing leads into, the head is null.
    """
    arrivals = edges.select(
        *keys, stack(lit(2), "dst", "src", "src", lit(None)).alias("node", "before")
    )
    is_head = F.count("before") != 1
    state = LoopState()
    pointers = state.store(
        arrivals.dropna(subset=["node"])
        .groupBy(*keys, "node")
        .agg(
            when(is_head, col("node")).otherwise(F.min("before")).alias("head"),
            (~is_head).cast("long").alias("steps"),
            is_head.alias("settled"),
        )
    )
    before = None
    unsettled = pointers.where("NOT settled").count()
    while unsettled not in (0, before):
        onward = pointers.toDF(*keys, "head", "further", "more_steps", "settled")
        jumped = lookup_join(pointers.drop("settled"), onward, [*keys, "head"])
        steps = (col("steps") + col("more_steps")).alias("steps")
        pointers = state.store(
            jumped.select(*keys, "node", col("further").alias("head"), steps, "settled")
        )
        before = unsettled
        unsettled = pointers.where("NOT settled").count()
    return pointers.withColumn("head", when(col("settled"), col("head"))).drop(
        "settled"
    )


def _compute_depths_by_peeling(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    heads = find_chain_heads(edges, keys)
    own_heads = heads.where(col("steps") == 0).select(*keys, col("node").alias("dst"))
    merging = lookup_join(
        edges, own_heads, [*keys, "dst"], "left_semi"
    ).withColumnRenamed("src", "node")
    # A claim says that ``dst`` lies ``depth`` after ``head``, or at that depth once ``head`` is null.
    claims = lookup_join(merging, heads, [*keys, "node"]).select(
        *keys,
        "dst",
        coalesce("head", "node").alias("head"),
        (col("steps") + 1).alias("depth")
    )
    state, layers = LoopState(), []
    claims = state.store(claims.union(own_heads.select("*", lit(None), lit(0))))
    while True:
        totals = claims.groupBy(*keys, "dst").agg(
            F.max("depth").alias("base"), F.count("head").alias("waiting")
        )
        layers.append(materialize(totals.where(col("waiting") == 0).drop("waiting")))
        if layers[-1].isEmpty():
            break
        waiting = lookup_join(claims, layers[-1], [*keys, "dst"], "left_anti")
        advanced = lookup_join(
            waiting,
            layers[-1].withColumnRenamed("dst", "head"),
            [*keys, "head"],
            "left",
        )
        head = when(col("base").isNull(), col("head"))
        depth = col("depth") + coalesce("base", lit(0))
        claims = state.store(
            advanced.groupBy(*keys, "dst", head.alias("head")).agg(
                F.max(depth).alias("depth")
            )
        )
    bases = reduce(DataFrame.union, layers).withColumnRenamed("dst", "head")
    placed = lookup_join(heads, bases, [*keys, "head"], "left")
    return placed.select(
        *keys, "node", (col("base") + col("steps")).cast("int").alias("depth")
    )


def compute_longest_path_depths(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per graph and ``node``, the ``depth`` of the longest path to it; null on or after a cycle.

    ``keys`` tell many graphs apart. Every node must occur as a ``src``, with a null ``dst`` if it has
    no successor. Graphs that are counted to fit a task are sorted there. In larger ones, unbranched
    chains are contracted across the cluster, and the nodes where paths merge are peeled one layer per pass.
    """
    edges = materialize(edges.select(*keys, "src", "dst").distinct())
    sizes = edges.groupBy(*keys).count()
    large = sizes.where(col("count") > get_max_group_rows(edges.sparkSession)).select(
        *keys
    )
    if large.isEmpty():
        return _compute_depths_locally(edges, keys)
    small_graphs, large_graphs = (
        lookup_join(edges, large, keys, how) for how in ("left_anti", "left_semi")
    )
    return _compute_depths_locally(small_graphs, keys).unionByName(
        _compute_depths_by_peeling(large_graphs, keys)
    )
