"""Departure boards, calls by calendar day and headway statistics.

Headways are computed on distinct departure seconds, so the window partition for even the busiest
stop is bounded by the length of the service day.
"""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    lag,
    median,
    percentile_approx,
    row_number,
    when,
    xxhash64,
)

from tripweave.functions.clock import (
    DAY_S,
    HOUR_S,
    SERVICE_DAY_LIMIT_S,
    clock_label,
    count_elapsed_periods,
)
from tripweave.functions.parsing import parse_service_date
from tripweave.operators.calendar import get_trip_dates
from tripweave.operators.calls import Calls
from tripweave.operators.stops import map_stops_to_places, with_place
from tripweave.scaling import ordering
from tripweave.scaling.scratch import materialize
from tripweave.scaling.sizing import estimate_hot_key_shares

BUNCHING_THRESHOLD_S = 120
BOARD_SLICE_S = 60


def departure_boards(calls: Calls, stops: DataFrame) -> DataFrame:
    """Return each place's departures with their ``position`` in the day and their trip's ``destination``.

    A national interchange has too many departures for one task, so hot keys are numbered in one-minute slices.
    """
    departures = (
        calls.in_order(next_s=ordering.following("time_s"))
        .where(col("next_s").isNotNull())
        .drop("next_s")
    )
    destinations = map_stops_to_places(
        calls.spans().select("trip_id", "destination"), stops, "destination"
    )
    place_departures = materialize(
        with_place(
            calls.join_trips(departures, destinations),
            stops,
            spread_by=["trip_id", "time_s"],
        )
    )
    place_hash = xxhash64("place")
    is_hot_key = place_hash.isin(
        list(estimate_hot_key_shares(place_departures.select(place_hash)))
    )
    boards = ordering.scan_in_slices(
        place_departures,
        ["place"],
        ["time_s", "trip_id", "stop_sequence", "stop_id"],
        when(is_hot_key, count_elapsed_periods("time_s", BOARD_SLICE_S)).otherwise(0),
        position=ordering.row_number_scan(),
    )
    label = clock_label("time_s", with_seconds=False).alias("label")
    return boards.select(
        "place", "position", "time_s", label, "trip_id", "stop_id", "destination"
    )


def get_calls_on_calendar_day(
    calls: Calls, trips: DataFrame, calendar_dates: DataFrame, date: str
) -> DataFrame:
    """Return the calls on a calendar day, including calls after 24:00 from earlier service dates."""
    day = parse_service_date(date)
    candidate_dates = [
        day - datetime.timedelta(days)
        for days in range(SERVICE_DAY_LIMIT_S // DAY_S + 1)
    ]
    candidate_services = calendar_dates.where(
        col("date").isin([f"{d:%Y%m%d}" for d in candidate_dates])
    )
    dated_calls = calls.join_trips(
        calls.rows, get_trip_dates(trips, candidate_services).drop("route_id")
    )
    day_calls = dated_calls.where(
        date_add("service_date", count_elapsed_periods("time_s", DAY_S)) == day
    ).distinct()
    return day_calls.select(
        "service_date",
        "trip_id",
        "stop_sequence",
        "time_s",
        "stop_id",
        clock_label("time_s").alias("clock"),
    )


def with_gaps(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``gap_s``, the time since the key's previous row. Rows must be unique by ``keys`` and ``time_s``."""
    previous_s = lag("time_s").over(Window.partitionBy(*keys).orderBy("time_s"))
    return df.withColumn("gap_s", col("time_s") - previous_s)


def _compute_distinct_gaps(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return with_gaps(df.select(*keys, "time_s").distinct(), keys)


def stop_headways(calls: Calls, route_trips: DataFrame) -> DataFrame:
    """Compute the service span, headway statistics and expected wait of a random arrival per route and stop."""
    stop_keys = ["route_id", "stop_id"]
    departures = calls.hops().select(
        "trip_id", "stop_id", col("from_s").alias("time_s")
    )
    gap_s = col("gap_s")
    return (
        _compute_distinct_gaps(calls.join_trips(departures, route_trips), stop_keys)
        .groupBy(*stop_keys)
        .agg(
            count("*").alias("departures"),
            F.min("time_s").alias("first_s"),
            F.max("time_s").alias("last_s"),
            F.min(gap_s).alias("min_gap_s"),
            median(gap_s).alias("median_gap_s"),
            F.max(gap_s).alias("max_gap_s"),
            (F.sum(gap_s.cast("long") * gap_s) / (2 * F.sum(gap_s))).alias(
                "expected_wait_s"
            ),
        )
    )


def compute_headway_quantiles(
    calls: Calls, route_trips: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Compute hourly headway counts and quantiles across all routes, with rank error at most ``1 / accuracy``."""
    gaps = _compute_distinct_gaps(
        calls.join_trips(calls.rows, route_trips), ["route_id", "stop_id"]
    )
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        "gap_s", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        gaps.where(col("gap_s").isNotNull())
        .groupBy(count_elapsed_periods("time_s", HOUR_S).alias("hour"))
        .agg(
            count("*").alias("gaps"),
            *(
                quantiles[index].alias(f"p{percentile}_s")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )


def corridor_headways(
    bus_segments: DataFrame, bunching_threshold_s: int = BUNCHING_THRESHOLD_S
) -> DataFrame:
    """Aggregate departures and bunching across all routes per area, direction, stop and hour."""
    stop_keys = ["area_id", "direction", "stop"]
    hour = count_elapsed_periods("time_s", HOUR_S).alias("hour")
    by_route = bus_segments.groupBy(
        *stop_keys, col("from_s").alias("time_s"), "selection"
    ).count()
    by_second = by_route.groupBy(*stop_keys, "time_s").agg(
        F.sum("count").alias("count")
    )

    # When several buses depart in the same second, the first gets that second's gap and the rest get a gap of 0.
    zero_gap_count = col("count") - 1
    frequency = (
        with_gaps(by_second, stop_keys)
        .groupBy(*stop_keys, hour)
        .agg(
            F.sum("count").alias("departures"),
            (
                F.sum(zero_gap_count) + count_if(col("gap_s") < bunching_threshold_s)
            ).alias("bunched"),
            F.max(coalesce("gap_s", when(zero_gap_count > 0, 0))).alias("max_gap_s"),
        )
    )
    route_counts = by_route.groupBy(*stop_keys, hour).agg(
        count_distinct("selection").alias("routes")
    )
    return frequency.join(route_counts, [*stop_keys, "hour"]).select(
        *stop_keys, "hour", "departures", "routes", "bunched", "max_gap_s"
    )


def frequency_runs(
    calls: Calls, route_trips: DataFrame, min_departures: int = 3
) -> DataFrame:
    """Find maximal runs of trip starts with a constant headway per route, origin and destination."""
    route_keys = ["route_id", "origin", "destination"]
    starts = (
        calls.spans()
        .join(route_trips, "trip_id")
        .withColumnRenamed("start_s", "time_s")
    )
    gaps = _compute_distinct_gaps(starts, route_keys)

    # Gaps and islands: time increases by one headway per row within a run, so this difference identifies the run.
    headway_window = Window.partitionBy(*route_keys, "gap_s").orderBy("time_s")
    run_id = col("time_s") - col("gap_s") * row_number().over(headway_window)
    return (
        gaps.where(col("gap_s").isNotNull())
        .withColumn("stretch", run_id)
        .groupBy(*route_keys, col("gap_s").alias("headway_s"), "stretch")
        .agg(
            F.min(col("time_s") - col("gap_s")).alias("start_s"),
            F.max("time_s").alias("end_s"),
            (count("*") + 1).alias("departures"),
        )
        .where(col("departures") >= min_departures)
        .select(*route_keys, "start_s", "end_s", "headway_s", "departures")
    )
