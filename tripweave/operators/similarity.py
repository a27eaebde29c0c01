"""An exact similarity join of sets, by prefix filtering (Bayardo et al. 2007; Xiao et al. 2008)."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least

from tripweave.functions.digests import set_digest
from tripweave.operators.stops import with_place
from tripweave.scaling import ordering
from tripweave.scaling.joins import lookup_join, add_column_suffix
from tripweave.scaling.scratch import materialize
from tripweave.scaling.sizing import has_large_groups


def get_route_places(
    stop_times: DataFrame, route_trips: DataFrame, stops: DataFrame
) -> DataFrame:
    """One row per ``route_id`` and ``place`` that any of its trips calls at."""
    served = lookup_join(
        stop_times.select("trip_id", "stop_id").dropna(), route_trips, ["trip_id"]
    )
    placed = with_place(served.select("route_id", "stop_id").distinct(), stops)
    return placed.select("route_id", "place").distinct()


def _generate_candidate_pairs(elements: DataFrame, threshold: Fraction) -> DataFrame:
    """The pairs of sets, the larger as ``set_a``, that share one of the rare places they would have to."""

    def rarest(overlap: Fraction, suffix: str) -> DataFrame:
        # A set that shares ``overlap`` of this one's places must hold one of these.
        size = col("set.size")
        leading = (
            size - col("rank") + 1
        ) * overlap.denominator >= size * overlap.numerator
        return add_column_suffix(
            elements.where(leading).select("set", "place"), suffix, keep=["place"]
        )

    larger = rarest(threshold, "_a")
    smaller = rarest(2 * threshold / (1 + threshold), "_b")
    comparable = (
        col("set_b.size") * threshold.denominator
        >= col("set_a.size") * threshold.numerator
    )
    pairs = lookup_join(larger, smaller, ["place"], spread_by=["set_a"])
    return (
        pairs.where((col("set_b") <= col("set_a")) & comparable)
        .select("set_a", "set_b")
        .distinct()
    )


def find_similar_routes(served: DataFrame, threshold: float = 0.5) -> DataFrame:
    """All pairs of routes whose sets of places have a Jaccard similarity of at least ``threshold``.

    Routes with equal sets are compared as one. Places are ranked rarest first and sets meet only on
    their rarest few, so an interchange that every route serves brings no candidates together. Sets
    stay rows throughout and are never gathered.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, got {threshold}"
        )
    served = materialize(served)
    routes = materialize(
        served.groupBy("route_id").agg(set_digest("place").alias("set"))
    )
    popularity = served.groupBy("place").agg(count("*").alias("routes"))
    examples = routes.groupBy("set").agg(F.min("route_id").alias("route_id"))
    ranked = ordering.in_order(
        lookup_join(lookup_join(served, examples, ["route_id"]), popularity, ["place"]),
        ["route_id"],
        ["routes", "place"],
        split=has_large_groups(served, ["route_id"]),
        rank=ordering.row_number_scan(),
    )
    elements = materialize(ranked.select("set", "place", "rank"))

    members = elements.select("set", "place")
    candidates = _generate_candidate_pairs(
        elements, Fraction(threshold).limit_denominator()
    )
    checks = lookup_join(members.toDF("set_b", "place"), candidates, ["set_b"])
    pairs = (
        lookup_join(
            checks, members.toDF("set_a", "place"), ["set_a", "place"], "left_semi"
        )
        .groupBy("set_a", "set_b")
        .agg(count("*").alias("shared"))
        .withColumn(
            "similarity",
            col("shared") / (col("set_a.size") + col("set_b.size") - col("shared")),
        )
        .where(col("similarity") >= threshold)
    )
    for side in ("_a", "_b"):
        pairs = lookup_join(
            add_column_suffix(routes, side),
            pairs,
            [f"set{side}"],
            spread_by=[f"route_id{side}"],
        )
    once = (col("set_a") != col("set_b")) | (col("route_id_a") < col("route_id_b"))
    return pairs.where(once).select(
        least("route_id_a", "route_id_b").alias("route_a"),
        greatest("route_id_a", "route_id_b").alias("route_b"),
        "shared",
        "similarity",
    )
