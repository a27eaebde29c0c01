"""How trips chain into the working day of a vehicle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, stack, struct, when

from tripweave.operators.stops import with_place
from tripweave.scaling import ordering
from tripweave.scaling.scratch import materialize
from tripweave.scaling.sizing import has_large_groups

TURNAROUND_S = 300


def with_terminal_places(spans: DataFrame, stops: DataFrame) -> DataFrame:
    """Turn each trip's ``origin`` and ``destination`` from stops into places."""
    for end in ("origin", "destination"):
        placed = with_place(
            spans.withColumnRenamed(end, "stop_id"), stops, spread_by=["trip_id"]
        )
        spans = placed.withColumnRenamed("place", end).drop("stop_id")
    return spans


def block_layovers(block_spans: DataFrame, *, split: bool) -> DataFrame:
    """The wait between each two trips of a block, and whether a vehicle could really make the change."""
    chained = ordering.in_order(
        block_spans,
        ["block_id"],
        ["start_s", "trip_id"],
        split=split,
        next_trip_id=ordering.following("trip_id"),
        next_start_s=ordering.following("start_s"),
        next_origin=ordering.following("origin"),
    )
    layover_s = col("next_start_s") - col("end_s")
    elsewhere = col("next_origin") != col("destination")
    status = when(layover_s < 0, "overlap").when(elsewhere, "elsewhere").otherwise("ok")
    return chained.where(col("next_trip_id").isNotNull()).select(
        "block_id",
        "trip_id",
        "next_trip_id",
        layover_s.alias("layover_s"),
        status.alias("status"),
    )


def propagate_delays(
    spans: DataFrame, vehicle: Sequence[str], *, split: bool
) -> DataFrame:
    """Add each trip's ``position`` in its vehicle's day, and the ``delay_s`` with which the trips before make it leave.

    ``cause_trip_id`` is the last trip before a delayed one that left on time. A trip leaves at the latest of all
    earlier starts plus the running time since, so two running scans take the place of going trip by trip.
    """
    order = ["start_s", "trip_id"]
    timed = spans.withColumn(
        "duration_s", greatest(col("end_s") - col("start_s"), lit(0))
    )
    scans = {
        "position": ordering.row_number_scan(),
        "driven_s": ordering.running_total("duration_s"),
    }
    driven = ordering.in_order(timed, vehicle, order, split=split, **scans)
    idle_s = col("start_s") - col("driven_s") + col("duration_s")
    claims = driven.withColumn(
        "claim", struct(idle_s.alias("idle_s"), "position", "trip_id")
    )
    settled = ordering.in_order(
        claims, vehicle, order, split=split, punctual=ordering.running_max("claim")
    )
    delay_s = col("punctual.idle_s") - idle_s
    results = {
        "position": col("position").cast("int"),
        "delay_s": delay_s,
        "cause_trip_id": when(delay_s > 0, col("punctual.trip_id")),
    }
    return settled.withColumns(results).select(*spans.columns, *results)


def knock_on_delays(
    old_spans: DataFrame, new_spans: DataFrame, block_trips: DataFrame
) -> DataFrame:
    """The :func:`carried_delays` of each block's trips by their new spans, and the ``old_delay_s`` by the old."""
    editions = old_spans.withColumn("is_new", lit(False)).unionByName(
        new_spans.withColumn("is_new", lit(True))
    )
    spans = materialize(
        editions.select("trip_id", "is_new", "start_s", "end_s").join(
            block_trips, "trip_id"
        )
    )
    vehicle = ["block_id", "is_new"]
    delays = materialize(
        propagate_delays(spans, vehicle, split=has_large_groups(spans, vehicle))
    )
    before = delays.where("NOT is_new").select(
        "block_id", "trip_id", col("delay_s").alias("old_delay_s")
    )
    compared = delays.where("is_new").join(before, ["block_id", "trip_id"], "left")
    return compared.select(
        "block_id",
        "trip_id",
        "position",
        "start_s",
        "delay_s",
        "cause_trip_id",
        "old_delay_s",
    )


def minimum_fleet(
    route_spans: DataFrame, turnaround_s: int = TURNAROUND_S
) -> DataFrame:
    """The fewest ``vehicles`` that can run each route's trips without running empty.

    A terminus needs as many vehicles as its departures ever get ahead of its arrivals, and the sum of
    these deficits is the true minimum. Netting per second bounds the running sum.
    """
    terminus = ["route_id", "place"]
    ready_s = col("end_s") + turnaround_s
    movements = route_spans.where(col("start_s") < col("end_s")).select(
        "route_id",
        stack(
            lit(2), "origin", "start_s", lit(1), "destination", ready_s, lit(-1)
        ).alias("place", "time_s", "need"),
    )
    seconds = movements.groupBy(*terminus, "time_s").agg(
        F.sum("need").alias("need"), count_if(col("need") > 0).alias("trips")
    )
    deficit = F.sum("need").over(Window.partitionBy(*terminus).orderBy("time_s"))
    return (
        seconds.withColumn("deficit", deficit)
        .groupBy(*terminus)
        .agg(
            F.sum("trips").alias("trips"),
            greatest(F.max("deficit"), lit(0)).alias("vehicles"),
        )
        .groupBy("route_id")
        .agg(F.sum("trips").alias("trips"), F.sum("vehicles").alias("vehicles"))
    )
