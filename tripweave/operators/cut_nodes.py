"""Articulation points of a graph, computed without depth-first search (Tarjan and Vishkin 1985).

The algorithm works on any spanning forest. An Euler tour assigns each subtree an interval, which is used to test
whether an edge leaves the subtree. Tree edges on a common cycle form a *block* (biconnected component), and removing
a node leaves one component per incident block. Iterations are logarithmic in the node count, regardless of diameter.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    lit,
    min_by,
    monotonically_increasing_id,
    shiftright,
    stack,
    struct,
    when,
    xxhash64,
)

from tripweave.operators.graphs import (
    symmetrize_edges,
    find_chain_heads,
    connected_components,
    relabel_nodes,
)
from tripweave.scaling import ordering
from tripweave.scaling.intervals import CELL, Grid
from tripweave.scaling.joins import lookup_join, add_column_suffix
from tripweave.scaling.scratch import LoopState, materialize
from tripweave.scaling.sizing import has_large_groups


def build_spanning_forest(arcs: DataFrame) -> DataFrame:
    """Return the edges of a spanning forest. ``arcs`` must contain every edge in both directions.

    In each iteration, a node selects the edge to its lowest-hash neighbour if that hash is lower than its own. The
    resulting trees are contracted into the nodes of the next iteration.
    """
    state = LoopState()
    graph = arcs.withColumn("edge", struct("src", "dst"))
    forest = [arcs.limit(0)]
    while not graph.isEmpty():
        src_key, dst_key = (
            struct(xxhash64(c, lit(len(forest))), col(c).alias("node"))
            for c in ("src", "dst")
        )
        min_edges = (
            graph.where(dst_key < src_key)
            .groupBy("src")
            .agg(min_by(struct("dst", "edge"), dst_key).alias("lowest"))
        )
        tree_edges = materialize(
            min_edges.select("lowest.dst", "src", "lowest.edge").toDF(
                "src", "dst", "edge"
            )
        )
        forest.append(tree_edges.select("edge.*"))
        roots = find_chain_heads(tree_edges, []).select("node", "head")
        contracted = relabel_nodes(
            relabel_nodes(graph, "src", roots), "dst", roots
        ).where(col("src") != col("dst"))
        graph = state.store(
            contracted.groupBy("src", "dst").agg(F.min("edge").alias("edge"))
        )
    return reduce(DataFrame.union, forest)


def _compute_euler_tour(forest: DataFrame, roots: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``parent`` and its ``enter`` and ``leave`` positions in the Euler tour.

    At each node, the tour continues to the neighbour that follows the one it arrived from. It descends to a node at
    ``enter``, returns to the parent at ``leave``, and enters exactly the node's descendants in between.
    """
    # List ranking takes many iterations, so use numeric arc IDs: 2 * edge from ``src``, 2 * edge + 1 in reverse.
    edges = materialize(
        symmetrize_edges(forest)
        .where("src < dst")
        .withColumn("edge", monotonically_increasing_id())
    )
    arc_id = 2 * col("edge")
    arcs = edges.select(
        stack(lit(2), "src", "dst", arc_id, "dst", "src", arc_id + 1).alias(
            "src", "dst", "arc"
        )
    )
    scans = {"next": ordering.following("arc"), "first": ordering.first("arc")}
    adjacency = ordering.in_order(
        arcs, ["src"], ["dst"], split=has_large_groups(arcs, ["src"]), **scans
    )
    root_flags = roots.select(col("node").alias("src"), lit(True).alias("is_root"))
    flagged = lookup_join(adjacency, root_flags, ["src"], "left")
    next_arc = coalesce("next", when(col("is_root").isNull(), col("first")))
    arc_ranks = find_chain_heads(
        flagged.select(col("arc").bitwiseXOR(1), next_arc).toDF("src", "dst"), []
    )
    bounds = F.min("steps").alias("enter"), F.max("steps").alias("leave")
    is_downward = (min_by("node", "steps") % 2 == 0).alias("downward")
    tour = (
        arc_ranks.groupBy(shiftright("node", 1).alias("edge"))
        .agg(is_downward, *bounds)
        .join(edges, "edge")
    )
    parent_child = when(col("downward"), array("src", "dst")).otherwise(
        array("dst", "src")
    )
    return tour.select(
        parent_child[1].alias("node"), parent_child[0].alias("parent"), "enter", "leave"
    )


def _compute_subtree_low_high(tree: DataFrame, indexed_arcs: DataFrame) -> DataFrame:
    """Return the ``lowest`` and ``highest`` ``enter`` position among the neighbours of each ``node``'s subtree."""
    grid = Grid.up_to(tree.agg(F.max("leave")).first()[0] or 1, 1)
    cell_keys = ["component", *CELL]
    min_max = F.min("lowest").alias("lowest"), F.max("highest").alias("highest")
    neighbour_positions = indexed_arcs.withColumns(
        dict.fromkeys(("lowest", "highest"), col("enter_dst"))
    )
    by_node = neighbour_positions.groupBy("component", "enter").agg(*min_max)
    by_cell = grid.around(by_node, col("enter")).groupBy(*cell_keys).agg(*min_max)
    return (
        lookup_join(grid.pieces(tree, col("enter"), col("leave")), by_cell, cell_keys)
        .groupBy("node")
        .agg(*min_max)
    )


def _blocks(tree: DataFrame, arcs: DataFrame) -> DataFrame:
    """Return the biconnected component (``block``) of the edge from each ``node`` to its parent."""

    def with_tour_interval(df: DataFrame, column: str) -> DataFrame:
        intervals = add_column_suffix(
            tree.select(col("node").alias(column), "enter", "leave"),
            f"_{column}",
            keep=[column],
        )
        return lookup_join(df, intervals, [column])

    indexed_arcs = materialize(
        with_tour_interval(
            lookup_join(arcs.withColumnRenamed("src", "node"), tree, ["node"]), "dst"
        )
    )
    cross_edges = indexed_arcs.where(col("leave") < col("enter_dst")).select(
        "node", "dst"
    )
    children = with_tour_interval(
        tree.join(_compute_subtree_low_high(tree, indexed_arcs), "node"), "parent"
    )
    bypassing = children.where(
        (col("lowest") < col("enter_parent")) | (col("highest") > col("leave_parent"))
    )
    auxiliary_edges = cross_edges.union(bypassing.select("node", "parent")).toDF(
        "src", "dst"
    )
    return connected_components(tree.select("node"), auxiliary_edges).select(
        "node", col("component").alias("block")
    )


def find_articulation_points(edges: DataFrame) -> DataFrame:
    """Return each ``node`` whose removal splits its component of ``size`` nodes into multiple ``pieces``.

    ``cut_off`` counts the nodes outside the largest piece. Edge direction, duplicates and self-loops are ignored.
    """
    arcs = materialize(symmetrize_edges(edges))
    components = materialize(
        connected_components(arcs.select(col("src").alias("node")).distinct(), arcs)
    )
    subtrees = _compute_euler_tour(
        build_spanning_forest(arcs), components.where(col("node") == col("component"))
    )
    root_defaults = {
        "enter": coalesce("enter", lit(-1)),
        "leave": coalesce("leave", 2 * col("size")),
    }
    tree = materialize(
        components.join(subtrees, "node", "left").withColumns(root_defaults)
    )

    subtree_size = shiftright(col("leave") - col("enter") + 1, 1)
    endpoints = stack(
        lit(2), "parent", subtree_size, "node", col("size") - subtree_size
    ).alias("node", "beyond")
    tree_edges = tree.where(col("parent").isNotNull()).join(_blocks(tree, arcs), "node")
    piece_sizes = (
        tree_edges.select("block", "size", endpoints)
        .groupBy("node", "size", "block")
        .sum("beyond")
    )
    cut_off = (col("size") - 1 - F.max("sum(beyond)")).alias("cut_off")
    totals = piece_sizes.groupBy("node", "size").agg(
        count("*").alias("pieces"), cut_off
    )
    return totals.where(col("pieces") > 1).select("node", "pieces", "size", "cut_off")
