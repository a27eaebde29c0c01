"""Order raw stop times, look them up by trip, and interpolate missing times."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    floor,
    spark_partition_id,
    struct,
    when,
)

from tripweave.functions.clock import DAY_S, clock_label, count_elapsed_periods
from tripweave.functions.parsing import parse_integer, parse_time
from tripweave.operators.calls import (
    CALL_ORDER,
    deduplicate_trip_rows,
    has_oversized_trips,
)
from tripweave.operators.timetables import nest_timetable, with_service_seconds
from tripweave.scaling import ordering
from tripweave.sources.sorted_table import SortedTable


def order_stops(stop_times: DataFrame) -> DataFrame:
    """Add ``seq``, each row's 1-based position within its trip in timetable order. Duplicate rows are kept."""
    df = stop_times.where(col("trip_id").isNotNull()).withColumn(
        "_number", parse_integer("stop_sequence")
    )
    sort_cols = ["_number", "departure_time", "stop_id"]
    split = has_oversized_trips(stop_times)
    if split:
        # Duplicate rows tie on every sort column, so splitting them across slices requires a tie-breaker.
        df = df.withColumn("_source", spark_partition_id())
        sort_cols = [*sort_cols, "_source"]
    numbered = ordering.in_order(
        df, ["trip_id"], sort_cols, split=split, seq=ordering.row_number_scan()
    )
    return numbered.withColumn("seq", col("seq").cast("int")).drop("_number", "_source")


def get_trip_departures(stop_times: DataFrame) -> DataFrame:
    """Return each trip's departures, numbered in order, as service-day seconds and wall-clock labels."""
    ordered = order_stops(
        stop_times.select("trip_id", "stop_sequence", "stop_id", "departure_time")
    )
    return with_service_seconds(ordered, "departure_time").select(
        "trip_id",
        "seq",
        "stop_id",
        "departure_time",
        "time_s",
        count_elapsed_periods("time_s", DAY_S).alias("day_offset"),
        clock_label("time_s").alias("clock"),
        clock_label("time_s", with_seconds=False).alias("axis_label"),
    )


def fetch_trips(table: SortedTable, trip_ids: Collection[str] | DataFrame) -> DataFrame:
    """Look up the ``stops`` of each requested ``trip_id``, in timetable order, from stop times sorted by trip.

    Each stop has its raw ``stop_id`` and ``time`` from the feed. Duplicates are kept; unknown trips get an empty array.
    """
    requested_ids = (
        trip_ids
        if isinstance(trip_ids, DataFrame)
        else table.spark.createDataFrame(list(trip_ids), "string")
    )
    entries = nest_timetable(
        table.lookup(trip_ids).withColumn("stop", col("stop_id")), ["trip_id"]
    )
    stops = (
        coalesce("stops", array())
        .cast("array<struct<stop_id:string,time:string>>")
        .alias("stops")
    )
    return (
        requested_ids.toDF("trip_id")
        .dropna()
        .distinct()
        .join(entries, "trip_id", "left")
        .select("trip_id", stops)
    )


def fill_missing_times(stop_times: DataFrame) -> DataFrame:
    """Linearly interpolate missing times between the surrounding timed calls and flag them as ``interpolated``.

    Missing times stay null at either end of a trip, and where the surrounding times decrease.
    """
    split = has_oversized_trips(stop_times)
    parsed = stop_times.select(
        "trip_id",
        parse_integer("stop_sequence").alias("stop_sequence"),
        parse_time("departure_time").alias("time_s"),
        "stop_id",
    ).dropna(subset=["trip_id", "stop_sequence", "stop_id"])
    numbered = ordering.in_order(
        deduplicate_trip_rows(parsed, split=split),
        ["trip_id"],
        CALL_ORDER,
        split=split,
        seq=ordering.row_number_scan(),
    )
    with_anchors = ordering.in_order(
        numbered.withColumn(
            "anchor", when(col("time_s").isNotNull(), struct("seq", "time_s"))
        ),
        ["trip_id"],
        CALL_ORDER,
        split=split,
        before=ordering.previous_known("anchor"),
        after=ordering.following_known("anchor"),
    )
    gap_s = col("after.time_s") - col("before.time_s")
    elapsed_s = floor(
        gap_s
        * (col("seq") - col("before.seq"))
        / (col("after.seq") - col("before.seq"))
    )
    interpolated_s = when(
        col("time_s").isNull() & (gap_s >= 0), col("before.time_s") + elapsed_s
    ).cast("int")
    return with_anchors.select(
        "trip_id",
        col("seq").cast("int"),
        "stop_id",
        coalesce("time_s", interpolated_s).alias("time_s"),
        interpolated_s.isNotNull().alias("interpolated"),
    )
