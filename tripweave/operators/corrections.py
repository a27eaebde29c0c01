"""Apply transit operators' corrections to individual calls, keyed by trip id and numeric stop sequence."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from tripweave.functions.parsing import parse_integer
from tripweave.operators.calls import Calls
from tripweave.scaling import ordering
from tripweave.scaling.joins import unskewed_join, lookup_join
from tripweave.scaling.scratch import materialize

UPSERT, DELETE = "upsert", "delete"
CALL_KEYS = ("trip_id", "stop_sequence")
UPDATE_ORDER = ("issued_at", "update_id")


def _parse_call_keys(df: DataFrame) -> DataFrame:
    return df.withColumn("stop_sequence", parse_integer("stop_sequence")).dropna(
        subset=list(CALL_KEYS)
    )


def filter_valid_updates(updates: DataFrame) -> DataFrame:
    """Return the updates with a valid call key and action, setting the value columns of deletes to null."""
    value_cols = {
        name: when(col("action") == UPSERT, col(name))
        for name in ("stop_id", "departure_time")
    }
    return _parse_call_keys(
        updates.where(col("action").isin(UPSERT, DELETE))
    ).withColumns(value_cols)


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the most recently issued valid update for each call, regardless of arrival order."""
    latest = F.max(struct(*UPDATE_ORDER, "action", "stop_id", "departure_time"))
    return (
        filter_valid_updates(updates)
        .groupBy(*CALL_KEYS)
        .agg(latest.alias("latest"))
        .select(*CALL_KEYS, "latest.*")
    )


def filter_newer_updates(latest_updates: DataFrame, target: DataFrame) -> DataFrame:
    """Return the updates issued after the last update, if any, applied to the same call in ``target``."""
    applied = target.dropna(subset=["update_id"]).select(
        *CALL_KEYS, struct(*UPDATE_ORDER).alias("applied")
    )
    is_newer = col("applied").isNull() | (struct(*UPDATE_ORDER) > col("applied"))
    return (
        latest_updates.join(applied, list(CALL_KEYS), "left")
        .where(is_newer)
        .drop("applied")
    )


def deduplicate_calls(stop_times: DataFrame) -> DataFrame:
    """Return one stop time per valid call key, keeping the minimum by ``departure_time`` string, then ``stop_id``."""
    min_call = F.min(struct("departure_time", "stop_id"))
    calls = _parse_call_keys(stop_times).groupBy(*CALL_KEYS).agg(min_call.alias("call"))
    return calls.select(*CALL_KEYS, "call.stop_id", "call.departure_time")


def apply_trip_updates(stop_times: DataFrame, latest_updates: DataFrame) -> DataFrame:
    """Apply ``latest_updates`` to the raw stop times and return only the rows of the affected trips."""
    columns = ["trip_id", "stop_sequence", "stop_id", "departure_time"]
    updated_keys = latest_updates.select(
        "trip_id", col("stop_sequence").alias("number")
    )
    unchanged = (
        lookup_join(stop_times, updated_keys, ["trip_id"], "left_semi")
        .withColumn("number", parse_integer("stop_sequence"))
        .join(updated_keys, ["trip_id", "number"], "left_anti")
    )
    upserts = latest_updates.where(col("action") == UPSERT).withColumn(
        "stop_sequence", col("stop_sequence").cast("string")
    )
    return unchanged.select(*columns).union(upserts.select(*columns))


def apply_span_updates(
    spans: DataFrame, stop_times: DataFrame, latest_updates: DataFrame
) -> DataFrame:
    """Apply ``latest_updates`` to the trip ``spans`` incrementally, recomputing only the affected trips."""
    affected_calls = Calls.of(
        materialize(apply_trip_updates(stop_times, latest_updates))
    )
    return unskewed_join(spans, latest_updates, ["trip_id"], "left_anti").unionByName(
        affected_calls.spans()
    )


def diff_entries(
    old_entries: DataFrame, new_entries: DataFrame, keys: list[str]
) -> DataFrame:
    """Return the entries that were ``added``, ``removed`` or ``changed``, with ``old_stops`` and ``new_stops``."""
    before = old_entries.select(*keys, col("stops").alias("old_stops"))
    after = new_entries.withColumnRenamed("stops", "new_stops")
    old_stops = col("old_stops")
    new_stops = col("new_stops")
    change_type = (
        when(old_stops.isNull(), "added")
        .when(new_stops.isNull(), "removed")
        .otherwise("changed")
    )
    return (
        before.join(after, keys, "full")
        .where(~old_stops.eqNullSafe(new_stops))
        .withColumn("change", change_type)
    )


def with_validity_intervals(versions: DataFrame, *, split: bool) -> DataFrame:
    """Add SCD Type 2 columns to each call version: ``valid_to`` (the next ``valid_from``) and ``is_current``."""
    history = ordering.in_order(
        versions,
        CALL_KEYS,
        ["valid_from", "update_id"],
        split=split,
        valid_to=ordering.following("valid_from"),
    )
    return history.withColumn(
        "is_current", col("valid_to").isNull() & (col("action") == UPSERT)
    )
