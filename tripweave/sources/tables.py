"""Load input tables from a directory."""

from collections.abc import Callable, Collection
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tripweave import filesystem
from tripweave.scaling.concurrency import run_concurrently
from tripweave.schemas import FEED_COLUMNS, SCHEMAS
from tripweave.sources.feed_csv import read_feed_table
from tripweave.sources.sorted_table import SortedTable

# The bucketing and sort key for each table of a stored feed.
SORT_KEYS = {
    "stop_times": "trip_id",
    "trips": "trip_id",
    "calendar_dates": "service_id",
    "stops": "stop_id",
    "routes": "route_id",
    "areas": "area_id",
    "area_routes": "route_id",
    "stop_aliases": "stop_id",
}


class Tables:
    """Exposes the input tables as attributes, each loaded lazily on first access."""

    calendar_dates: DataFrame
    trips: DataFrame
    stop_times: DataFrame
    stops: DataFrame
    routes: DataFrame
    areas: DataFrame
    area_routes: DataFrame
    stop_aliases: DataFrame
    timetable_files: DataFrame
    probes: DataFrame
    stop_time_updates: DataFrame
    feed_files: DataFrame

    def __init__(self, loader: Callable[[str], DataFrame]):
        self._load = cache(loader)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return self._load(name)


def read_feed(
    spark: SparkSession,
    folder: str,
    quarantine_dir: str | None = None,
    **table_columns: Collection[str],
) -> Tables:
    """Return the tables of an extracted GTFS feed. See :func:`read_feed_table`.

    ``table_columns`` maps table names to the columns a job needs, as in ``trips=["trip_id"]``. These tables are read
    eagerly and concurrently, pruned to those columns.
    """

    def read_table(name: str) -> DataFrame:
        return read_feed_table(
            spark, folder, name, quarantine_dir, table_columns.get(name)
        )

    preloaded = run_concurrently(spark, read_table, table_columns)
    return Tables(
        lambda name: preloaded[name] if name in preloaded else read_table(name)
    )


def get_sorted_table(spark: SparkSession, folder: str, name: str) -> SortedTable:
    """Return the :class:`SortedTable` at ``NAME.sorted`` in ``folder``."""
    return SortedTable(spark, f"{folder}/{name}.sorted")


def has_table(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether the table exists in a format supported by :func:`open_tables`."""
    return any(
        filesystem.exists(spark, f"{folder}/{name}.{ext}")
        for ext in ("parquet", "jsonl", "txt", "sorted")
    )


def open_tables(
    spark: SparkSession, folder: str, *, all_columns: bool = False
) -> Tables:
    """Open the tables in ``folder``, stored as ``NAME.parquet``, ``NAME.jsonl``, GTFS ``NAME.txt`` or ``NAME.sorted``.

    Parquet is read with the declared schema, or with the schema inferred from the files if ``all_columns`` is set.
    """

    def load_table(name: str) -> DataFrame:
        base_path = f"{folder}/{name}"
        if filesystem.exists(spark, f"{base_path}.parquet"):
            reader = spark.read if all_columns else spark.read.schema(SCHEMAS[name])
            return reader.parquet(f"{base_path}.parquet")
        if filesystem.exists(spark, f"{base_path}.jsonl"):
            return spark.read.schema(SCHEMAS[name]).json(
                f"{base_path}.jsonl", mode="FAILFAST"
            )
        if name in FEED_COLUMNS and filesystem.exists(spark, f"{base_path}.txt"):
            return read_feed_table(spark, folder, name)
        if filesystem.exists(spark, f"{base_path}.sorted"):
            return get_sorted_table(spark, folder, name).read()
        raise FileNotFoundError(f"{folder} has no table {name}")

    return Tables(load_table)


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read ``NAME.parquet`` as a stream. It may be a directory that receives new files, or a single file."""
    path = f"{folder}/{name}.parquet"
    if filesystem.is_file(spark, path):
        # The streaming file source requires a directory or a glob, so wrap the file name in a glob pattern.
        path = f"{folder}/{{{name}.parquet}}"
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )
