"""Parse feeds from multiple operators, with each file stored as raw CSV text in one row of ``feed_files``.

Column order varies by file, so a single CSV schema cannot be used. Fields are resolved by their
position in each file's header, and IDs are scoped to their ``feed_id``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    col,
    concat,
    get,
    length,
    lit,
    posexplode_outer,
    regexp_extract_all,
    replace,
    shiftright,
    split,
    substr,
    transform,
    when,
)

from tripweave.functions.parsing import parse_service_date
from tripweave.operators.timetables import nest_timetable
from tripweave.scaling.joins import lookup_join
from tripweave.scaling.sizing import get_shuffle_partitions, repartition_if_small

FILE_NAMES = ("calendar_dates.txt", "trips.txt", "stops.txt", "stop_times.txt")
RECORD_COLUMNS = (
    "service_id",
    "date",
    "route_id",
    "trip_id",
    "stop_sequence",
    "stop_id",
    "departure_time",
    "stop_name",
)

# Matches a comma and the next field: either quoted (inner quotes doubled) or unquoted up to the next comma.
_CSV_FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def _split_lines(content: Column) -> Column:
    text = when(
        content.startswith(_BYTE_ORDER_MARK), substr(content, lit(2))
    ).otherwise(content)
    return array_remove(split(text, r"\r?\n"), "")


def _split_raw_fields(line: Column) -> Column:
    regex_fields = regexp_extract_all(concat(lit(","), line), lit(_CSV_FIELD_PATTERN))
    return when(line.contains('"'), regex_fields).otherwise(split(line, ","))


def _unquote_field(field: Column) -> Column:
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"') & field.endswith('"'), unquoted)
        .otherwise(field)
    )


def parse_feed_records(
    feed_files: DataFrame,
    file_names: Sequence[str] = FILE_NAMES,
    columns: Sequence[str] = RECORD_COLUMNS,
) -> DataFrame:
    """Parse the named files into one row per record, with ``columns`` as strings; missing or empty fields are null."""
    files = repartition_if_small(
        feed_files.where(col("file_name").isin(*file_names)), "file_id"
    )
    header = transform(
        _split_raw_fields(get("lines", 0)), lambda name: _unquote_field(name)
    )
    indexed_files = (
        files.withColumn("lines", _split_lines(col("content")))
        .withColumn("header", header)
        .withColumns(
            {name: (array_position("header", name) - 1).cast("int") for name in columns}
        )
    )
    records = (
        indexed_files.select("*", posexplode_outer("lines").alias("record_no", "line"))
        .where(col("record_no") > 0)
        # Splitting fields is the expensive step, so first distribute the lines of large files across partitions.
        .repartition(
            get_shuffle_partitions(feed_files.sparkSession),
            "file_id",
            shiftright("record_no", 12),
        )
        .withColumn("fields", _split_raw_fields(col("line")))
    )
    values = (_unquote_field(get("fields", name)).alias(name) for name in columns)
    return records.select("file_id", "record_no", "feed_id", "file_name", *values)


def build_operator_timetables(feed_files: DataFrame, date: str) -> DataFrame:
    """Build each feed's timetable entries for a date, using its own stop names. Incomplete feeds yield no entries."""
    parse_service_date(date)

    def parse_table(name: str, *columns: str) -> DataFrame:
        return parse_feed_records(feed_files, [f"{name}.txt"], columns).select(
            "feed_id", *columns
        )

    services = (
        parse_table("calendar_dates", "service_id", "date")
        .where(col("date") == date)
        .distinct()
    )
    trips = parse_table("trips", "route_id", "trip_id", "service_id").dropna()
    active_trips = lookup_join(
        trips, services, ["feed_id", "service_id"], "left_semi", spread_by=["trip_id"]
    )
    stops = parse_table("stops", "stop_id", "stop_name").dropna()
    stop_names = stops.groupBy("feed_id", "stop_id").agg(
        F.min("stop_name").alias("stop")
    )
    stop_times = parse_table(
        "stop_times", "trip_id", "stop_sequence", "stop_id", "departure_time"
    )
    named_stop_times = lookup_join(
        stop_times, stop_names, ["feed_id", "stop_id"], spread_by=["trip_id"]
    )
    active_stop_times = named_stop_times.join(
        active_trips.drop("service_id").distinct(), ["feed_id", "trip_id"]
    )
    return nest_timetable(active_stop_times, ["feed_id", "route_id", "trip_id"])
