"""Parse published timetables, where the ``body`` of each file holds one JSON array of entries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    forall,
    from_json,
    get,
    lit,
    posexplode_outer,
    schema_of_variant,
    sha1,
    size,
    when,
)

from tripweave.operators.axes import with_area_settings
from tripweave.operators.timetables import BUS, RAIL
from tripweave.scaling.sizing import repartition_if_small
from tripweave.schemas import ENTRY_TYPE

PUBLISHED_KEYS = ("file_id", "entry_no")

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}

# Matches wherever a field other than ``stops`` may hold a value that is neither a string nor null.
_NON_STRING_VALUE_PATTERN = r'"(?<!"stops")\s*:\s*[^"n\s]'
_VARIANT_ENTRIES_SCHEMA = (
    "array<struct<trip_id:variant,stops:array<struct<stop:variant,time:variant>>>>"
)


def _all_stops_match(entry: Column, predicate) -> Column:
    return entry["stops"].isNull() | forall(entry["stops"], predicate)


def _fields_are_strings(body: Column) -> Column:
    """Check that ``trip_id``, ``stop`` and ``time`` hold only JSON strings or nulls.

    Spark coerces any JSON value into a string field, so bodies that may contain other types are re-parsed as variants.
    """

    def is_string_or_null(value: Column) -> Column:
        return value.isNull() | schema_of_variant(value).isin("STRING", "VOID")

    def has_valid_types(entry: Column) -> Column:
        stops_valid = _all_stops_match(
            entry,
            lambda stop: is_string_or_null(stop["stop"])
            & is_string_or_null(stop["time"]),
        )
        return is_string_or_null(entry["trip_id"]) & stops_valid

    return ~body.rlike(_NON_STRING_VALUE_PATTERN) | forall(
        from_json(body, _VARIANT_ENTRIES_SCHEMA), has_valid_types
    )


def parse_bodies(files: DataFrame) -> DataFrame:
    """Replace ``body`` with ``entries``, which is null unless the body is a single well-formed array of entries.

    By default, Spark accepts a bare object as an array and ignores trailing text. To reject both, the body is
    parsed inside an envelope, between two sentinel elements. The sentinels hold the body's own hash, so the body
    cannot forge them, and a body that closes the envelope early loses one of them.
    """
    body_hash = sha1("body")
    sentinel = concat(lit('[{"trip_id":"'), body_hash, lit('"}]'))
    envelope = concat(
        lit('{"arrays":['), sentinel, lit(","), "body", lit(","), sentinel, lit("]}")
    )
    parsed = from_json(
        envelope,
        f"arrays array<array<{ENTRY_TYPE}>>, fault string",
        _STRICT_JSON_OPTIONS,
    )
    # Exploding a single-element array stops the optimizer from repeating the parse in every check below.
    parsed_files = files.withColumn("_parsed", explode(array(parsed)))
    leading_sentinel, entries, trailing_sentinel = (
        get("_parsed.arrays", index) for index in range(3)
    )
    is_valid = (
        col("_parsed.fault").isNull()
        & (size("_parsed.arrays") == 3)
        & (leading_sentinel == trailing_sentinel)
        & forall(
            entries,
            lambda entry: entry.isNotNull()
            & _all_stops_match(entry, lambda stop: stop.isNotNull()),
        )
        & _fields_are_strings(col("body"))
    )
    return parsed_files.withColumn("entries", when(is_valid, entries)).drop(
        "body", "_parsed"
    )


def explode_entries(parsed_files: DataFrame) -> DataFrame:
    """Explode ``entries`` into one row each, with a 1-based ``entry_no``, ``trip_id`` and ``stops``."""
    exploded = parsed_files.select(
        "*", posexplode_outer("entries").alias("_index", "_entry")
    )
    return (
        exploded.where(col("_index").isNotNull())
        .select(
            "*", (col("_index") + 1).alias("entry_no"), "_entry.trip_id", "_entry.stops"
        )
        .drop("entries", "_index", "_entry")
    )


def parse_published_entries(files: DataFrame) -> DataFrame:
    """Return the entries of all readable files, tagged with each file's area, network and line."""
    return explode_entries(parse_bodies(repartition_if_small(files, "file_id")))


def get_drawable_entries(files: DataFrame, areas: DataFrame) -> DataFrame:
    """Return the published bus and rail entries of known areas, joined with their area settings."""
    drawable_files = repartition_if_small(
        files.where(col("network").isin(BUS, RAIL)), "file_id"
    )
    return explode_entries(
        parse_bodies(with_area_settings(drawable_files, areas, spread_by="file_id"))
    )
