"""Scheduled running times between consecutive stops.

The statistics are exact, yet taken from histograms of whole seconds, so the busiest pair of stops
brings no more rows to a task than a quiet one can.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    least,
    lit,
    map_from_arrays,
    posexplode,
    size,
    try_divide,
    when,
    zip_with,
)

from tripweave.functions.geometry import distance_m
from tripweave.operators.calls import Calls
from tripweave.operators.routes import route_details
from tripweave.operators.stops import get_stop_location_candidates, stop_locations
from tripweave.scaling.joins import lookup_array_elements, lookup_join
from tripweave.scaling.scratch import materialize
from tripweave.scaling.sizing import is_broadcastable

STOP_PAIR_KEYS = ("from_stop", "to_stop")
TIME_COLUMNS = ("from_s", "to_s")

# The highest believable average speed in km/h, by GTFS route type: tram, metro, rail, bus and ferry.
SPEED_LIMITS_KMH = {"0": 80, "1": 120, "2": 350, "3": 130, "4": 80}
MPS_TO_KMH = 3.6

# Timetables are often given in whole minutes, so a run may really be this much longer.
TIMING_TOLERANCE_S = 60


def build_stop_hops(calls: Calls) -> DataFrame:
    """Every hop of a trip with its stops, its times and ``run_s``, which is negative if times go back."""
    run_s = (col("to_s") - col("from_s")).alias("run_s")
    return calls.hops(stop="stop_id").select(
        "trip_id", "segment_no", *STOP_PAIR_KEYS, *TIME_COLUMNS, run_s
    )


def _min_distance_m(here: Column | str, there: Column | str) -> Column:
    return least(
        *(distance_m(get(here, a), get(there, b)) for a in (0, 1) for b in (0, 1))
    )


def _hop_lengths_m(claims: Column) -> Column:
    hops = size(claims) - 1
    return zip_with(F.slice(claims, 1, hops), F.slice(claims, 2, hops), _min_distance_m)


def measure_hops(calls: Calls, stops: DataFrame, trips: DataFrame) -> DataFrame:
    """Every hop with its ``from_s``, ``run_s`` and straight ``distance_m``, null without both locations.

    A hop comes once for each row of ``trips`` with its ``trip_id``, and has that row's columns. Where a stop's rows
    disagree on its location the shortest distance is taken, since a wrong location is nearly always a distant one.

    In a large feed the calls are shuffled only by trip, and each sequence of stops is measured once.
    """
    claims = get_stop_location_candidates(stops)
    columns = [
        "trip_id",
        "segment_no",
        "from_s",
        (col("to_s") - col("from_s")).alias("run_s"),
        "distance_m",
    ]
    if calls.split or is_broadcastable(calls.rows):
        hops = calls.with_stop_facts(claims, "left").hops(claims="claims")
        measured = hops.withColumn(
            "distance_m", _min_distance_m("from_claims", "to_claims")
        )
        return calls.join_trips(measured.select(*columns), trips)
    listed = (
        calls.lists()
        .select("trip_id", "calls.stop_id", "calls.time_s")
        .toDF("trip_id", "stop_ids", "times")
    )
    return (
        lookup_array_elements(
            calls.join_trips(listed, trips),
            "stop_ids",
            claims,
            "lengths",
            _hop_lengths_m,
        )
        .select("*", posexplode("lengths").alias("index", "distance_m"))
        .withColumn("segment_no", col("index") + 1)
        .withColumns(
            {"from_s": get("times", "index"), "to_s": get("times", "segment_no")}
        )
        .select(*columns, *trips.drop("trip_id").columns)
    )


def compute_run_time_stats(hops: DataFrame) -> DataFrame:
    """Per pair of stops, the extremes, mean and percentiles of the runs that do not go back."""
    histogram = hops.where(col("run_s") >= 0).groupBy(*STOP_PAIR_KEYS, "run_s").count()
    pair = Window.partitionBy(*STOP_PAIR_KEYS).orderBy("run_s")
    ranked = histogram.withColumns(
        {
            "reached": F.sum("count").over(pair),
            "total": F.sum("count").over(
                pair.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
        }
    )

    def percentile(percent: int) -> Column:
        covered = col("reached") * 100 >= col("total") * percent
        return F.min(when(covered, col("run_s"))).alias(f"p{percent}_s")

    return ranked.groupBy(*STOP_PAIR_KEYS).agg(
        F.sum("count").alias("hops"),
        F.min("run_s").alias("min_s"),
        (F.sum(col("run_s") * col("count")) / F.sum("count")).alias("mean_s"),
        percentile(50),
        percentile(90),
        F.max("run_s").alias("max_s"),
    )


def run_time_outliers(
    hops: DataFrame, min_hops: int = 5, min_excess_s: int = 120, spreads: float = 5.0
) -> DataFrame:
    """The hops further from their pair's median than both ``min_excess_s`` and ``spreads`` median deviations."""
    hops = materialize(hops.select("trip_id", "segment_no", *STOP_PAIR_KEYS, "run_s"))
    histogram = hops.groupBy(*STOP_PAIR_KEYS, "run_s").count()
    pair = Window.partitionBy(*STOP_PAIR_KEYS)
    deviation = F.abs(col("run_s") - col("median_s"))
    unusual = (
        histogram.withColumn("hops", F.sum("count").over(pair))
        .withColumn("median_s", F.percentile("run_s", 0.5, col("count")).over(pair))
        .withColumn("spread_s", F.percentile(deviation, 0.5, col("count")).over(pair))
        .where(
            (col("hops") >= min_hops)
            & (deviation > min_excess_s)
            & (deviation > spreads * col("spread_s"))
        )
        .select(*STOP_PAIR_KEYS, "run_s", "median_s")
    )
    flagged = lookup_join(
        hops, unusual, [*STOP_PAIR_KEYS, "run_s"], spread_by=["trip_id"]
    )
    return flagged.select("trip_id", "segment_no", *STOP_PAIR_KEYS, "run_s", "median_s")


def segment_speeds(
    calls: Calls, route_trips: DataFrame, routes: DataFrame, stops: DataFrame
) -> DataFrame:
    """Per route and pair of located stops, its straight-line ``mean_kmh`` and how many hops are ``too_fast``.

    If all hops beat the limit of the route's mode, a stop is probably misplaced or the route's type is
    wrong; if few do, their times are. A route of unknown mode gets the highest limit.
    """
    hops = calls.join_trips(
        build_stop_hops(calls).where(col("run_s") >= 0), route_trips
    )
    runs = hops.groupBy("route_id", *STOP_PAIR_KEYS, "run_s").count()
    for end in STOP_PAIR_KEYS:
        runs = lookup_join(runs, stop_locations(stops).toDF(end, f"{end}_at"), [end])
    runs = lookup_join(
        runs, route_details(routes), ["route_id"], "left", spread_by=STOP_PAIR_KEYS
    )

    limits = map_from_arrays(
        lit(list(SPEED_LIMITS_KMH)), lit(list(SPEED_LIMITS_KMH.values()))
    )
    limit_kmh = coalesce(limits[col("route_type")], lit(max(SPEED_LIMITS_KMH.values())))

    def kmh(seconds: Column) -> Column:
        return try_divide(MPS_TO_KMH * col("distance_m"), seconds)

    too_fast = kmh(col("run_s") + TIMING_TOLERANCE_S) > limit_kmh
    return (
        runs.withColumn("distance_m", distance_m("from_stop_at", "to_stop_at"))
        .groupBy("route_id", *STOP_PAIR_KEYS, "distance_m")
        .agg(
            F.sum("count").alias("hops"),
            kmh(F.sum(col("run_s") * col("count")) / F.sum("count")).alias("mean_kmh"),
            F.sum(when(too_fast, col("count")).otherwise(0)).alias("too_fast"),
        )
    )
