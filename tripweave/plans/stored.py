"""Jobs that write a feed as sorted, bucketed tables, so later jobs avoid shuffles and lookups scan less data."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from tripweave.operators import stop_times, timetables, trajectories
from tripweave.operators.calls import Calls
from tripweave.operators.published import PUBLISHED_KEYS
from tripweave.plans.steps import (
    DEFAULT_DATE,
    resolve_output_dir,
    get_active_route_trips,
    get_viewer_entries,
)
from tripweave.scaling.joins import lookup_join
from tripweave.sources.sorted_table import SortedTable
from tripweave.sources.tables import SORT_KEYS, has_table, open_tables, get_sorted_table


def _write_sorted_table(
    rows: DataFrame, base_dir: str, table_name: str, key: str
) -> SortedTable:
    table = get_sorted_table(rows.sparkSession, base_dir, table_name)
    table.write(rows, key)
    return table


def store_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the feed and area settings as sorted, bucketed tables, and return row and key counts per table.

    Downstream jobs can then use ``output_dir`` as their data directory. Those that join, sort or aggregate
    stop times by trip no longer need a shuffle. Tables missing from the feed are skipped.
    """
    tables = open_tables(spark, data_dir, all_columns=True)
    target_dir = resolve_output_dir(spark, output_dir)

    def write_and_count_by_key(name: str) -> DataFrame:
        stored_df = _write_sorted_table(
            getattr(tables, name), target_dir, name, SORT_KEYS[name]
        ).read()
        key_counts = stored_df.groupBy(col(SORT_KEYS[name]).alias("key")).count()
        return key_counts.select(
            lit(name).alias("table_name"),
            col("key").isNotNull().alias("is_known"),
            "count",
        )

    table_names = [
        name
        for name in SORT_KEYS
        if name == "stop_times" or has_table(spark, data_dir, name)
    ]
    agg_exprs = (
        F.sum("count").alias("row_count"),
        count_if("is_known").alias("keys"),
        F.max("count").alias("largest"),
    )
    return (
        reduce(DataFrame.union, map(write_and_count_by_key, table_names))
        .groupBy("table_name")
        .agg(*agg_exprs)
    )


def route_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    date: str = DEFAULT_DATE,
) -> DataFrame:
    """Bucket stop times by trip, then list each route's segments for the date without reshuffling the stop times."""
    tables = open_tables(spark, data_dir)
    calls = Calls.of(
        _write_sorted_table(
            tables.stop_times,
            resolve_output_dir(spark, output_dir),
            "stop_times",
            "trip_id",
        ).read()
    )
    route_trips = get_active_route_trips(tables, date)
    segments = calls.join_trips(calls.on(route_trips).hops(stop="stop_id"), route_trips)
    return segments.select(
        "route_id", "trip_id", "segment_no", "from_stop", "to_stop", "from_s", "to_s"
    )


def fetch_trip_times(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store stop times for fast lookup by trip, then fetch every trip referenced by a stop time update."""
    tables = open_tables(spark, data_dir)
    keyed_stop_times = tables.stop_times.where(col("trip_id").isNotNull())
    table = _write_sorted_table(
        keyed_stop_times, resolve_output_dir(spark, output_dir), "stop_times", "trip_id"
    )
    return stop_times.fetch_trips(table, tables.stop_time_updates.select("trip_id"))


def fetch_station_calls(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store stop times for fast lookup by stop, then fetch those at each area's station."""
    tables = open_tables(spark, data_dir)
    calls = tables.stop_times.select(
        "trip_id", "stop_sequence", "stop_id", "departure_time"
    )
    table = _write_sorted_table(
        calls.where(col("stop_id").isNotNull()),
        resolve_output_dir(spark, output_dir),
        "stop_calls",
        "stop_id",
    )
    station_stops = timetables.get_station_stops(tables.areas)
    return timetables.calls_at(
        table.lookup(station_stops.select("stop_id")), station_stops
    ).select("area_id", *calls.columns)


def fetch_trip_paths(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the diagram's trip paths for fast lookup by trip, then fetch those that viewers hover over."""
    tables = open_tables(spark, data_dir)
    columns = "area_id", "trip_id", *PUBLISHED_KEYS, "side", "points"
    paths = trajectories.trip_paths(get_viewer_entries(tables)).select(*columns)
    table = _write_sorted_table(
        paths.where(col("trip_id").isNotNull()),
        resolve_output_dir(spark, output_dir),
        "trip_paths",
        "trip_id",
    )
    hovered_trips = tables.probes.select(
        "area_id", col("hover_trip_id").alias("trip_id")
    )
    return lookup_join(
        table.lookup(hovered_trips.select("trip_id")),
        hovered_trips,
        hovered_trips.columns,
        "left_semi",
    )
