"""Graph analysis of the transit network, with places as nodes and trip segments as edges."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, nullif

from tripweave.operators import graphs
from tripweave.operators.calls import Calls
from tripweave.operators.cut_nodes import find_articulation_points
from tripweave.operators.stops import map_stops_to_places
from tripweave.scaling import ordering
from tripweave.scaling.scratch import materialize


def _build_call_edges(calls: Calls, column: str) -> DataFrame:
    """Return one edge per call, from ``src`` to the next call's ``dst``, which is null if absent or equal to ``src``."""
    ordered_calls = calls.in_order(onward=ordering.following(column))
    return ordered_calls.select(
        "trip_id", col(column).alias("src"), nullif("onward", column).alias("dst")
    )


def _links(calls: Calls, stops: DataFrame) -> DataFrame:
    """Return ``src`` to ``dst`` place edges weighted by ``calls``; ``dst`` is null if they lead to no other place."""
    return (
        calls.moves(stops)
        .select("place", nullif("next_place", "place"), "calls")
        .toDF("src", "dst", "calls")
    )


def find_network_components(calls: Calls, stops: DataFrame) -> DataFrame:
    """Return each ``place`` with its connected ``component`` and the number of ``places`` in that component."""
    # Linking every call to its trip's first place yields the same components with much shorter paths.
    star_edges = (
        calls.in_order(dst=ordering.first("stop_id"))
        .select(col("stop_id").alias("src"), "dst")
        .distinct()
    )
    edges = materialize(map_stops_to_places(star_edges, stops, "src", "dst").distinct())
    components = graphs.connected_components(
        edges.select(col("src").alias("node")).distinct(), edges
    )
    return components.select("node", "component", "size").toDF(
        "place", "component", "places"
    )


def find_critical_places(calls: Calls, stops: DataFrame) -> DataFrame:
    """Find the articulation points of the network: each ``place`` whose closure disconnects its component.

    ``places`` is the component's size, ``pieces`` the number of parts it splits into, and ``cut_off`` the number of
    places disconnected. Edges link consecutive calls of a trip, and vehicles cannot pass through a closed place.
    """
    return find_articulation_points(_links(calls, stops)).toDF(
        "place", "pieces", "places", "cut_off"
    )


def compute_place_rank(
    calls: Calls, stops: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``place``, weighting edges by their number of vehicle movements."""
    return graphs.page_rank(
        _links(calls, stops), iterations, damping, weight="calls"
    ).toDF("place", "score")


def infer_route_axes(calls: Calls, directed_trips: DataFrame) -> DataFrame:
    """Assign each stop a ``slot`` that increases along every trip of its route and direction; null on cycles."""
    route_keys = ["route_id", "direction_id"]
    depths = graphs.compute_longest_path_depths(
        calls.join_trips(_build_call_edges(calls, "stop_id"), directed_trips),
        route_keys,
    )
    return depths.toDF(*route_keys, "stop_id", "slot")
