"""Iterative graph searches over the transit network, run until convergence.

Each iteration scans whole trips rather than single hops, as in RAPTOR (Delling et al. 2012). The number of
iterations therefore depends on the number of transfers in a journey, not on the number of stops.
"""

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tripweave.functions.clock import SERVICE_DAY_LIMIT_S
from tripweave.operators.calls import Calls
from tripweave.operators.stops import map_stops_to_places, with_place
from tripweave.operators.timetables import get_station_stops
from tripweave.scaling import ordering
from tripweave.scaling.joins import prefilter_by_bitmap, lookup_join
from tripweave.scaling.scratch import LoopState, materialize
from tripweave.scaling.sizing import has_large_groups

# Longer trips are split into several rides to bound the size of each window partition. Transfers are free,
# so splitting may add an iteration but never changes the result.
HOPS_PER_RIDE = 4096

# Rides with the same stop sequence are packed into rows of approximately this many time values.
TIMES_PER_BUNDLE = 16_384


def find_busiest_place(calls: Calls, stops: DataFrame) -> DataFrame:
    """Return the single ``place`` with the most calls."""
    stop_counts = calls.distinct().groupBy(col("stop_id").alias("place")).count()
    counts = (
        map_stops_to_places(stop_counts, stops, "place")
        .groupBy("place")
        .agg(F.sum("count").alias("count"))
    )
    return counts.orderBy(desc("count"), "place").limit(1).select("place")


def station_places(areas: DataFrame, stops: DataFrame) -> DataFrame:
    """Return the distinct ``area_id`` and ``place`` pairs for each area's station."""
    return (
        with_place(get_station_stops(areas), stops)
        .select("area_id", "place")
        .distinct()
    )


def _group_contiguous_rides(
    hops: DataFrame, id_col: str, seq_col: str, is_usable: Column
) -> DataFrame:
    """Filter to usable hops and assign a shared ``ride`` key to each contiguous run of them."""
    chunk = floor(col(seq_col) / HOPS_PER_RIDE)
    gap_count = count_if(~is_usable).over(
        Window.partitionBy(id_col, chunk).orderBy(seq_col)
    )
    ride_key = struct(col(id_col).alias("line"), chunk.alias("piece"), col("breaks"))
    return (
        hops.withColumn("breaks", gap_count)
        .where(is_usable)
        .withColumn("ride", ride_key)
        .drop("breaks")
    )


def _build_ride_bundles(
    calls: Calls, stops: DataFrame, is_usable: Column
) -> tuple[DataFrame, DataFrame]:
    """Group contiguous rides of usable hops into bundles by stop sequence, and index the bundles by place.

    The first DataFrame has one row per ``bundle``, with its ``places`` and an array of times for each of its
    ``rides``. The second has one row per bundle and ``index`` into its places, with that ``place`` and ``last_s``,
    the latest time any of the bundle's rides calls there.
    """
    state = LoopState()
    hops = _group_contiguous_rides(
        calls.hops(stop="stop_id"), "trip_id", "segment_no", is_usable
    )
    sorted_hops = sort_array(
        collect_list(struct("segment_no", "from_stop", "from_s", "to_stop", "to_s"))
    )
    rides = state.store(
        hops.groupBy("trip_id", "ride")
        .agg(sorted_hops.alias("hops"))
        .select(
            *(
                concat(F.slice(f"hops.from_{field}", 1, 1), f"hops.to_{field}")
                for field in ("stop", "s")
            )
        )
        .toDF("stop_ids", "times")
    )
    split = has_large_groups(rides, ["stop_ids"])
    numbered = ordering.in_order(
        rides, ["stop_ids"], ["times"], split=split, number=ordering.row_number_scan()
    )
    bucket = floor(col("number") * size("times") / TIMES_PER_BUNDLE).alias("part")
    grouped_rides = numbered.groupBy("stop_ids", bucket).agg(
        collect_list("times").alias("rides")
    )
    bundles = state.store(
        grouped_rides.withColumn("bundle", monotonically_increasing_id())
    )

    last_s = array_max(transform("rides", lambda times: times[col("index")])).alias(
        "last_s"
    )
    visits = bundles.select("*", posexplode("stop_ids").alias("index", "place"))
    visits = materialize(
        map_stops_to_places(
            visits.select("bundle", "index", "place", last_s), stops, "place"
        )
    )
    places = sort_array(collect_list(struct("index", "place")))["place"].alias("places")
    return (
        state.store(
            bundles.select("bundle", "rides").join(
                visits.groupBy("bundle").agg(places), "bundle"
            )
        ),
        visits,
    )


def compute_earliest_arrivals(
    calls: Calls,
    stops: DataFrame,
    sources: DataFrame,
    leave_s: int,
    until_s: int = SERVICE_DAY_LIMIT_S,
) -> DataFrame:
    """Compute the earliest ``arrive_s`` at every ``place`` reachable by ``until_s``.

    Journeys start from the places in ``sources`` at ``leave_s``. Any other columns in ``sources`` identify
    independent searches, which run as one batch. Transfers are instantaneous and unlimited.
    """
    search_keys = [name for name in sources.columns if name != "place"]
    is_usable = col("from_s").between(leave_s, col("to_s")) & (col("to_s") <= until_s)
    bundles, visits = _build_ride_bundles(calls, stops, is_usable)

    # ``known_s`` is the arrival time before the last iteration; departures at or after it were already explored.
    def can_board(start: Column) -> Column:
        return col("times")[start["index"]].between(
            start["arrive_s"], start["known_s"] - 1
        )

    unreached_s = lit(SERVICE_DAY_LIMIT_S)
    state = LoopState()
    frontier_state = LoopState()
    starts_state = LoopState()
    reached = state.store(
        sources.select(
            *search_keys,
            "place",
            lit(leave_s).alias("arrive_s"),
            unreached_s.alias("known_s"),
        )
    )
    frontier = reached
    while not frontier.isEmpty():
        starts = (
            lookup_join(visits, frontier, ["place"], spread_by=["bundle"])
            .where(col("arrive_s") <= col("last_s"))
            .groupBy(*search_keys, "bundle")
            .agg(collect_list(struct("index", "arrive_s", "known_s")).alias("starts"))
        )
        arrivals = (
            lookup_join(bundles, starts_state.store(starts), ["bundle"])
            .withColumn("times", explode("rides"))
            .withColumn("boarded", array_min(F.filter("starts", can_board)["index"]))
            .select("*", posexplode("times").alias("index", "to_s"))
            .where(col("index") > col("boarded"))
            .select(*search_keys, col("places")[col("index")], "to_s", unreached_s)
        )
        merged = (
            reached.withColumn("known_s", col("arrive_s"))
            .union(arrivals)
            .groupBy(*search_keys, "place")
            .agg(F.min("arrive_s").alias("arrive_s"), F.min("known_s").alias("known_s"))
        )
        reached = state.store(merged)
        frontier = frontier_state.store(reached.where(col("arrive_s") < col("known_s")))
    return reached.drop("known_s")


def compute_fewest_rides(
    calls: Calls, stops: DataFrame, sources: DataFrame
) -> DataFrame:
    """Compute the minimum number of ``rides`` from ``sources`` to every reachable ``place``, ignoring times."""
    visits = materialize(
        with_place(calls.patterns("stop_id"), stops)
        .groupBy("pattern_id", "place")
        .agg(F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))
    )
    state = LoopState()
    frontier_state = LoopState()
    boardings_state = LoopState()
    frontier = reached = state.store(sources.select("place", lit(0).alias("rides")))
    for num_rides in itertools.count(1):
        boardings = boardings_state.store(
            lookup_join(
                visits, frontier, ["place"], "left_semi", spread_by=["pattern_id"]
            )
            .groupBy("pattern_id")
            .agg(F.min("first_seq").alias("boarded"))
        )
        downstream = visits.join(boardings, "pattern_id").where(
            col("last_seq") > col("boarded")
        )
        merged = (
            reached.union(downstream.select("place", lit(num_rides)))
            .groupBy("place")
            .agg(F.min("rides").alias("rides"))
        )
        reached = state.store(merged)
        frontier = frontier_state.store(reached.where(col("rides") == num_rides))
        if frontier.isEmpty():
            return reached


def find_nearest_targets(
    calls: Calls, stops: DataFrame, targets: DataFrame
) -> DataFrame:
    """Return each ``place``'s minimum ``ride_s`` to any of ``targets``, along with that target's ``area_id``.

    The cost of a hop is the minimum run time of any trip between its two places. Waiting time is ignored.
    """
    hop_keys = ["place", "next_place"]
    hop_costs = calls.moves(stops).select(*hop_keys, col("fastest_s").alias("cost_s"))
    patterns = map_stops_to_places(
        calls.patterns("stop_id").toDF("pattern_id", "seq", *hop_keys), stops, *hop_keys
    )
    weighted_hops = lookup_join(patterns, hop_costs, hop_keys, "left")
    rides = _group_contiguous_rides(
        weighted_hops, "pattern_id", "seq", col("cost_s").isNotNull()
    )
    elapsed_s = F.sum("cost_s").over(Window.partitionBy("ride").orderBy("seq"))
    hops = materialize(
        rides.select("ride", "seq", *hop_keys, "cost_s", elapsed_s.alias("elapsed_s"))
    )

    def make_label(ride_s: Column, area_id: Column) -> Column:
        return struct(ride_s.cast("long").alias("ride_s"), area_id.alias("area_id"))

    remaining_hops_window = Window.partitionBy("ride").orderBy(desc("seq"))
    state = LoopState()
    best_labels = state.store(
        targets.groupBy("place").agg(
            make_label(lit(0), F.min("area_id")).alias("label")
        )
    )
    frontier = best_labels
    while True:
        # Costs are cumulative from the start of the ride, so the best exit is a running minimum.
        exit_label = make_label(
            col("elapsed_s") + col("label.ride_s"), col("label.area_id")
        )
        boarding_label = make_label(
            col("exit.ride_s") - col("elapsed_s") + col("cost_s"), col("exit.area_id")
        )
        exits = frontier.toDF("next_place", "label")
        affected_hops = prefilter_by_bitmap(
            hops, prefilter_by_bitmap(hops, exits, ["next_place"]), ["ride"]
        )
        candidates = (
            lookup_join(
                affected_hops, exits, ["next_place"], "left", spread_by=["ride"]
            )
            .withColumn(
                "exit",
                F.min(when(col("label").isNotNull(), exit_label)).over(
                    remaining_hops_window
                ),
            )
            .where(col("exit").isNotNull())
            .select("place", boarding_label.alias("label"))
        )
        merged = (
            best_labels.withColumn("known", col("label"))
            .unionByName(candidates, allowMissingColumns=True)
            .groupBy("place")
            .agg(
                F.min("label").alias("label"),
                (~F.min("label").eqNullSafe(F.min("known"))).alias("improved"),
            )
        )
        labels = state.store(merged)
        best_labels = labels.drop("improved")
        frontier = labels.where("improved").drop("improved")
        if frontier.isEmpty():
            return best_labels.select("place", "label.area_id", "label.ride_s")
