"""One value per stop id, out of a stops table that may repeat and contradict itself."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, coalesce, col

from tripweave.functions.geometry import parse_location
from tripweave.functions.names import match_key
from tripweave.scaling.joins import lookup_join


def _min_per_stop(stops: DataFrame, value: Column, name: str) -> DataFrame:
    known = stops.select("stop_id", value.alias(name)).dropna()
    return known.groupBy("stop_id").agg(F.min(name).alias(name))


def get_stop_names(stops: DataFrame) -> DataFrame:
    """``stop_id`` and ``stop``, its smallest name; stops without one are left out."""
    return _min_per_stop(stops, col("stop_name"), "stop")


def get_stop_match_keys(stops: DataFrame) -> DataFrame:
    """``stop_id`` and ``key``, its name without regard to case, spacing, punctuation or Unicode form."""
    return get_stop_names(stops).select("stop_id", match_key("stop").alias("key"))


def stop_locations(stops: DataFrame) -> DataFrame:
    """``stop_id`` and its smallest valid ``location``; stops without one are left out."""
    return _min_per_stop(stops, parse_location("stop_lat", "stop_lon"), "location")


def get_stop_location_candidates(stops: DataFrame) -> DataFrame:
    """``stop_id`` and its ``claims``: its smallest and largest valid location, or just one if they agree."""
    located = stops.select(
        "stop_id", parse_location("stop_lat", "stop_lon").alias("location")
    ).dropna()
    claims = array_distinct(array(F.min("location"), F.max("location")))
    return located.groupBy("stop_id").agg(claims.alias("claims"))


def with_place(
    rows: DataFrame, stops: DataFrame, *, spread_by: Sequence[str] = ()
) -> DataFrame:
    """Add ``place``: the smallest parent station of ``stop_id``, or else that id itself."""
    parents = _min_per_stop(stops, col("parent_station"), "place")
    matched = lookup_join(rows, parents, ["stop_id"], "left", spread_by=spread_by)
    return matched.withColumn("place", coalesce("place", "stop_id"))


def map_stops_to_places(rows: DataFrame, stops: DataFrame, *columns: str) -> DataFrame:
    """Replace the stop ids in some columns by their places. Total the calls by stop first, and few rows are moved."""
    parents = _min_per_stop(stops, col("parent_station"), "_parent")
    for column in columns:
        matched = lookup_join(rows, parents.toDF(column, "_parent"), [column], "left")
        rows = matched.withColumn(column, coalesce("_parent", column)).select(
            *rows.columns
        )
    return rows
