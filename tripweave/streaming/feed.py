"""Streaming jobs for stop times and their corrections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit

from tripweave.functions.clock import clock_label, count_elapsed_periods
from tripweave.operators.calendar import get_distinct_trips
from tripweave.operators.corrections import (
    CALL_KEYS,
    filter_valid_updates,
    with_validity_intervals,
)
from tripweave.operators.timetables import (
    ROUTE_ENTRY_KEYS,
    route_timetable,
    with_service_seconds,
)
from tripweave.scaling.joins import prefilter_by_bitmap, lookup_join
from tripweave.scaling.scratch import materialize
from tripweave.scaling.sizing import has_large_groups
from tripweave.schemas import ROUTE_ENTRIES_SCHEMA
from tripweave.sources.appended_table import AppendedTable
from tripweave.sources.keyed_table import KeyedTable
from tripweave.streaming.maintain import MaintainedTable

DEPARTURES_SCHEMA = "trip_id string, stop_id string, time_s int, batch_id long"
FREQUENCIES_SCHEMA = (
    "stop_id string, window_s int, label string, trips long, first_s int, last_s int"
)
HISTORY_SCHEMA = (
    "update_id long, trip_id string, stop_sequence int, action string, stop_id string, "
    "departure_time string, valid_from timestamp, valid_to timestamp, is_current boolean"
)


def maintain_route_timetable(
    stop_times_df: DataFrame,
    trips_df: DataFrame,
    area_routes_df: DataFrame,
    stop_aliases_df: DataFrame,
    folder: str,
) -> MaintainedTable:
    """Maintain timetable entries for trips on the selected routes. Streaming state accumulates each entry's stops."""
    table = KeyedTable(
        stop_times_df.sparkSession,
        f"{folder}/entries",
        ROUTE_ENTRIES_SCHEMA,
        ROUTE_ENTRY_KEYS,
    )
    entries_df = route_timetable(
        trips_df, stop_times_df, area_routes_df, stop_aliases_df
    )
    return MaintainedTable.of_totals(entries_df, folder, table)


def maintain_stop_frequencies(
    stop_times_df: DataFrame, trips_df: DataFrame, folder: str, window_s: int = 600
) -> MaintainedTable:
    """Maintain the distinct trip count and the first and last departure per stop and service-day time window.

    Without a watermark, an exact count must retain every departure. Departures are appended to a table to avoid the
    per-row overhead of Spark's state store. Each micro-batch recomputes the affected windows from that table.
    """
    spark = stop_times_df.sparkSession
    keys = ["stop_id", "window_s"]
    frequencies_table = KeyedTable(
        spark, f"{folder}/frequencies", FREQUENCIES_SCHEMA, keys
    )
    departures_table = AppendedTable(spark, f"{folder}/departures", DEPARTURES_SCHEMA)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        departures_table.append(
            batch_df.withColumn("batch_id", lit(batch_id).cast("long")), batch_id
        )
        windowed_df = departures_table.read().withColumn(
            "window_s", count_elapsed_periods("time_s", window_s) * window_s
        )
        if frequencies_table.exists():
            batch_keys_df = materialize(
                windowed_df.where(col("batch_id") == batch_id).select(*keys).distinct()
            )
            windowed_df = lookup_join(
                prefilter_by_bitmap(windowed_df, batch_keys_df, keys),
                batch_keys_df,
                keys,
                "left_semi",
            )
        counts_df = windowed_df.groupBy(*keys).agg(
            count_distinct("trip_id").alias("trips"),
            F.min("time_s").alias("first_s"),
            F.max("time_s").alias("last_s"),
        )
        frequencies_table.merge(
            counts_df.withColumn("label", clock_label("window_s", with_seconds=False))
        )

    parsed_df = (
        with_service_seconds(stop_times_df, "departure_time")
        .select("trip_id", "stop_id", "time_s")
        .dropna()
    )
    departures_df = parsed_df.join(
        materialize(get_distinct_trips(trips_df)), "trip_id", "left_semi"
    )
    return MaintainedTable(departures_df, folder, merge_batch, frequencies_table.read)


def maintain_call_history(updates_df: DataFrame, folder: str) -> MaintainedTable:
    """Maintain an SCD Type 2 history of corrected calls, with a validity interval for each version.

    Each micro-batch recomputes only the affected calls and upserts only versions that are new or have a new ``valid_to``.
    """
    table = KeyedTable(
        updates_df.sparkSession,
        f"{folder}/history",
        HISTORY_SCHEMA,
        ["update_id"],
        bucket_by=["trip_id"],
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_keys_df = batch_df.select(*CALL_KEYS).distinct()
        existing_df = lookup_join(
            table.read_near(batch_keys_df),
            batch_keys_df,
            CALL_KEYS,
            "left_semi",
            spread_by=["update_id"],
        )
        existing_df = existing_df.withColumnRenamed("valid_to", "stored_to")
        new_df = (
            batch_df.distinct()
            .join(existing_df, "update_id", "left_anti")
            .withColumn("is_new", lit(True))
        )
        combined_df = materialize(
            existing_df.unionByName(new_df, allowMissingColumns=True)
        )
        versions_df = with_validity_intervals(
            combined_df, split=has_large_groups(combined_df, CALL_KEYS)
        )
        table.merge(
            versions_df.where(
                col("is_new") | ~col("valid_to").eqNullSafe(col("stored_to"))
            )
        )

    valid_updates_df = filter_valid_updates(updates_df).withColumnRenamed(
        "issued_at", "valid_from"
    )
    return MaintainedTable(valid_updates_df, folder, merge_batch, table.read)
