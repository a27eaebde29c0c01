"""Trip pattern analysis: stopping patterns, shared corridors, duplicate trips and direct connections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    greatest,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    size,
    sort_array,
    struct,
)

from tripweave.functions.digests import set_digest
from tripweave.operators.calendar import get_service_dates
from tripweave.operators.calls import Calls
from tripweave.scaling import ordering
from tripweave.scaling.joins import lookup_join
from tripweave.scaling.scratch import materialize
from tripweave.scaling.sizing import get_shuffle_partitions

CALLS_PER_BLOCK = 128


def build_route_patterns(calls: Calls, route_trips: DataFrame) -> DataFrame:
    """Return one row per route and sequence of ``stop_ids``, with its number of ``trips`` and an ``example_trip``."""
    sequences = calls.lists().select("trip_id", col("calls.stop_id").alias("stop_ids"))
    return (
        sequences.join(route_trips, "trip_id")
        .groupBy("route_id", "stop_ids")
        .agg(count("*").alias("trips"), F.min("trip_id").alias("example_trip"))
    )


def stopping_patterns(
    calls: Calls, route_trips: DataFrame, *, split_routes: bool
) -> DataFrame:
    """Rank each route's stop sequences by the number of trips that follow them."""
    ranked_patterns = ordering.in_order(
        build_route_patterns(calls, route_trips).withColumn("rarity", -col("trips")),
        ["route_id"],
        ["rarity", "example_trip"],
        split=split_routes,
        rank=ordering.row_number_scan(),
        route_total=ordering.group_sum_scan(col("trips")),
    )
    share = (col("trips") / col("route_total")).alias("share")
    return ranked_patterns.select(
        "route_id", col("rank").cast("int"), "stop_ids", "trips", share, "example_trip"
    )


def duplicate_trips(
    calls: Calls, trips: DataFrame, calendar_dates: DataFrame
) -> DataFrame:
    """Find trips with the same stops and times as a trip with a smaller ID on a shared service date.

    Duplicates are never compared pairwise. The minimum trip ID is computed per digest and date, and
    ``duplicate_of`` is the smallest of those across a trip's dates. That ID is also the minimum on every
    date the two trips share.
    """
    numbered_calls = calls.in_order(seq=ordering.row_number_scan())
    trip_digests = numbered_calls.groupBy("trip_id").agg(
        set_digest("seq", "stop_id", "time_s").alias("run")
    )
    trip_digests = materialize(trip_digests.where(col("run.size") > 1))
    duplicate_digests = (
        trip_digests.groupBy("run").count().where(col("count") > 1).select("run")
    )
    candidates = lookup_join(trip_digests, duplicate_digests, ["run"], "left_semi")
    candidate_trips = lookup_join(trips, candidates, ["trip_id"])
    trip_dates = lookup_join(
        candidate_trips,
        get_service_dates(calendar_dates),
        ["service_id"],
        spread_by=["trip_id"],
    )
    trip_dates = trip_dates.select("run", "trip_id", "service_date").distinct()
    canonical_trips = trip_dates.groupBy("run", "service_date").agg(
        F.min("trip_id").alias("duplicate_of")
    )
    duplicates = (
        lookup_join(trip_dates, canonical_trips, ["run", "service_date"])
        .where(col("duplicate_of") < col("trip_id"))
        .groupBy("trip_id", "duplicate_of")
        .agg(count("*").alias("shared_dates"))
    )
    return ordering.get_top_n_per_key(
        duplicates, ["trip_id"], ["duplicate_of"], 1
    ).drop("rank")


def find_shared_corridors(
    calls: Calls, route_trips: DataFrame, stops: DataFrame
) -> DataFrame:
    """Find sequences of three consecutive places that are served by at least two routes."""
    corridor_keys = ["place_1", "place_2", "place_3"]
    hops = (
        calls.with_places(stops)
        .hops(place="place")
        .where(col("from_place") != col("to_place"))
    )
    hops_with_next = ordering.in_order(
        hops,
        ["trip_id"],
        ["segment_no"],
        split=calls.split,
        onward=ordering.following("to_place"),
    )
    trip_corridors = (
        hops_with_next.select("trip_id", "from_place", "to_place", "onward")
        .toDF("trip_id", *corridor_keys)
        .dropna()
        .distinct()
    )

    # A trip listed on several routes is counted once, under its smallest route ID.
    first_routes = route_trips.groupBy("trip_id").agg(
        F.min("route_id").alias("first_route")
    )
    return (
        calls.join_trips(trip_corridors, route_trips.join(first_routes, "trip_id"))
        .groupBy(*corridor_keys, "route_id")
        .agg(count_if(col("route_id") == col("first_route")).alias("trips"))
        .groupBy(*corridor_keys)
        .agg(
            sort_array(collect_list("route_id")).alias("route_ids"),
            F.sum("trips").alias("trips"),
        )
        .where(size("route_ids") > 1)
    )


def _build_profile_blocks(calls: Calls) -> DataFrame:
    """Group trips that differ only in start time into one profile, and split its ``calls`` into blocks.

    Each profile has a representative ``trip_id``, a count of ``trips``, and start times from ``first_s`` to ``last_s``.
    """
    numbered_calls = calls.in_order(
        seq=ordering.row_number_scan(), start_s=ordering.first("time_s")
    )
    numbered_calls = numbered_calls.withColumn(
        "offset_s", col("time_s") - col("start_s")
    )
    profiles = (
        numbered_calls.groupBy("trip_id", "start_s")
        .agg(set_digest("seq", "stop_id", "offset_s").alias("profile"))
        .groupBy("profile")
        .agg(
            F.min("trip_id").alias("trip_id"),
            count("*").alias("trips"),
            F.min("start_s").alias("first_s"),
            F.max("start_s").alias("last_s"),
        )
        .withColumn("last_block", floor((col("profile.size") - 1) / CALLS_PER_BLOCK))
        .drop("profile")
    )
    return (
        calls.join_trips(numbered_calls, profiles)
        .groupBy(
            *profiles.columns, floor((col("seq") - 1) / CALLS_PER_BLOCK).alias("block")
        )
        .agg(collect_list(struct("seq", "stop_id", "offset_s")).alias("calls"))
    )


def build_ride_tiles(calls: Calls) -> tuple[DataFrame, DataFrame]:
    """Return the tiles of short trips and of long trips, each pairing a boarding block with an alighting block.

    The boarding block is in ``calls`` and the alighting block in ``onward``. A short trip fits in one tile,
    while the tiles of a long trip are distributed across all partitions.
    """
    num_partitions = get_shuffle_partitions(calls.rows.sparkSession)
    blocks = materialize(_build_profile_blocks(calls))
    short_trip_blocks = blocks.where(col("last_block") == 0)
    long_trip_blocks = blocks.where(col("last_block") > 0)
    tile_keys = ["trip_id", "block", "onward_block"]
    boarding = long_trip_blocks.withColumn(
        "onward_block", explode(sequence("block", "last_block"))
    )
    alighting = long_trip_blocks.select(
        "trip_id", explode(sequence(lit(0), "block")), "block", "calls"
    ).toDF(*tile_keys, "onward")
    return (
        short_trip_blocks.repartition(num_partitions, "trip_id").withColumn(
            "onward", col("calls")
        ),
        boarding.repartition(num_partitions, *tile_keys)
        .hint("merge")
        .join(alighting.repartition(num_partitions, *tile_keys), tile_keys),
    )


def _explode_profile_rides(tiles: DataFrame) -> DataFrame:
    board, alight = col("board"), col("alight")
    ride_s = alight["offset_s"] - board["offset_s"]
    return (
        tiles.withColumn("board", explode("calls"))
        .withColumn("alight", explode("onward"))
        .where(
            (board["seq"] < alight["seq"])
            & (board["stop_id"] != alight["stop_id"])
            & (ride_s >= 0)
        )
        .groupBy(
            "trip_id",
            "trips",
            board["stop_id"].alias("from_stop"),
            alight["stop_id"].alias("to_stop"),
        )
        .agg(
            F.min(ride_s).alias("fastest_s"),
            F.min(col("first_s") + board["offset_s"]).alias("first_s"),
            F.max(col("last_s") + board["offset_s"]).alias("last_s"),
        )
    )


def compute_direct_travel_times(calls: Calls) -> DataFrame:
    """Compute the trip count, fastest time and first and last departure per ordered stop pair on a common trip.

    The output requires enumerating stop pairs, but they are generated once per profile rather than per
    trip, in tiles of bounded size, and pre-aggregated before the shuffle.
    """
    short_trip_rides, long_trip_rides = map(
        _explode_profile_rides, build_ride_tiles(calls)
    )
    return (
        short_trip_rides.union(long_trip_rides)
        .groupBy("from_stop", "to_stop")
        .agg(
            F.sum("trips").alias("trips"),
            F.min("fastest_s").alias("fastest_s"),
            F.min("first_s").alias("first_s"),
            F.max("last_s").alias("last_s"),
        )
    )


def estimate_direct_reach(calls: Calls, precision_bits: int = 14) -> DataFrame:
    """Estimate, within about one percent, how many other stops are reachable from each stop without a transfer.

    A HyperLogLog sketch is accumulated in reverse along each pattern and the sketches are merged per stop,
    which avoids enumerating stop pairs. Each sketch includes the stop itself, which is subtracted at the end.
    """
    sketches = ordering.in_order(
        calls.patterns("stop_id").withColumn("from_end", -col("seq")),
        ["pattern_id"],
        ["from_end"],
        split=calls.split,
        sketch=ordering.running_sketch_scan("stop_id", precision_bits),
    )
    departure_sketches = sketches.where(col("stop_id") != col("next_stop_id"))
    reach_estimate = hll_sketch_estimate(hll_union_agg("sketch")) - 1
    return departure_sketches.groupBy("stop_id").agg(
        greatest(reach_estimate, lit(1)).alias("reach")
    )
