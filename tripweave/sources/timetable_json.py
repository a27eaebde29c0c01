"""Read and write timetables as JSON arrays for viewers and as splittable JSON Lines for distributed processing."""

import json
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_size,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    format_string,
    from_json,
    lit,
    nvl2,
    pmod,
    raise_error,
    replace,
    sequence,
    sort_array,
    struct,
    to_json,
    url_encode,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tripweave.operators.published import explode_entries, parse_bodies
from tripweave.scaling.joins import lookup_join
from tripweave.scaling.scratch import materialize
from tripweave.scaling.sizing import get_shuffle_partitions
from tripweave.schemas import ENTRY_TYPE, TIMETABLE_KEYS
from tripweave.sources.json_arrays import SPLIT_BYTES, read_array_chunks
from tripweave.sources.task_files import Folder, read_files, write_files
from tripweave.sources.versions import get_current_version, publish

ENTRIES_PER_FILE = 5000
_KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}

# The leading underscore makes Spark skip the catalogue when reading the whole directory.
_CATALOGUE_PATH = "_catalogue/files"


def read_numbered_entries(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read ``file``, 1-based ``entry_no``, ``trip_id`` and ``stops`` for each entry in standalone JSON array files.

    Files may be compact or pretty-printed. Those larger than ``split_bytes`` are split across tasks, with the same
    result. The read fails if a file is not a well-formed array of entries.
    """
    chunks_df = parse_bodies(read_array_chunks(spark, path, split_bytes))
    is_valid = array_size("entries") == coalesce("elements", array_size("entries"))
    error = raise_error(
        concat("file", lit(" is not a well-formed array of timetable entries"))
    )
    entries_df = explode_entries(
        chunks_df.withColumn("entries", when(is_valid, col("entries")).otherwise(error))
    )
    return entries_df.select(
        "file", (col("before") + col("entry_no")).alias("entry_no"), "trip_id", "stops"
    )


def read_timetable(spark: SparkSession, path: str) -> DataFrame:
    """Return only the ``trip_id`` and ``stops`` columns of :func:`read_numbered_entries`."""
    return read_numbered_entries(spark, path).select("trip_id", "stops")


def build_timetable_arrays(
    entries_df: DataFrame, timetables_df: DataFrame, entries_per_file: int
) -> DataFrame:
    """Hash-partition each timetable into JSON arrays of about ``entries_per_file`` entries, built in parallel.

    Returns the timetable keys, ``file_no``, the array as ``value``, and a ``digest`` whose XOR over a timetable's
    files depends only on its entries. Each timetable gets at least ``min_files`` files; empty ones contain ``[]``.
    """
    keys = list(TIMETABLE_KEYS)
    entry_json = to_json(struct("trip_id", "stops"), _KEEP_NULLS_OPTIONS)
    entries_df = materialize(
        entries_df.select(*keys, "trip_id", entry_json.alias("entry"))
    )
    file_counts_df = entries_df.groupBy(*keys).agg(
        ceil(count("*") / entries_per_file).alias("files")
    )
    # Few timetables need multiple files, so this lookup is usually small enough to join without a shuffle.
    multi_file_df = materialize(file_counts_df.where(col("files") > 1))
    bucketed_df = lookup_join(
        entries_df.dropna(subset=keys),
        multi_file_df,
        keys,
        "left",
        spread_by=["trip_id"],
    ).select(
        *keys,
        pmod(xxhash64("trip_id"), coalesce("files", lit(1))).alias("file_no"),
        "entry",
    )
    all_counts_df = file_counts_df.union(timetables_df.select(*keys, "min_files"))
    required_files_df = all_counts_df.select(
        *keys, explode(sequence(lit(0), col("files") - 1)).alias("file_no")
    )
    json_array = concat(
        lit("["), array_join(sort_array(collect_list("entry")), ","), lit("]")
    )
    digest = bit_xor(nvl2("entry", xxhash64("entry"), lit(0)))
    return (
        bucketed_df.unionByName(required_files_df, allowMissingColumns=True)
        .repartition(get_shuffle_partitions(entries_df.sparkSession), *keys, "file_no")
        .groupBy(*keys, "file_no")
        .agg(json_array.alias("value"), digest.alias("digest"))
    )


def write_timetable_arrays(
    entries_df: DataFrame,
    timetables_df: DataFrame,
    path: str,
    entries_per_file: int = ENTRIES_PER_FILE,
    totals: Observation | None = None,
) -> None:
    """Publish the output of :func:`build_timetable_arrays` under ``area_id=ID/timetable=NETWORK-SELECTION``.

    Files are recorded in a catalogue because a national feed has too many directories to list. If ``totals`` is
    given, the metrics it observed on the entries are stored in the manifest.
    """
    spark = entries_df.sparkSession
    arrays_df = build_timetable_arrays(
        entries_df, timetables_df.withColumn("min_files", lit(1)), entries_per_file
    )
    selection = replace(url_encode("selection"), lit("*"), lit("%2A"))
    file_path = format_string(
        "area_id=%d/timetable=%s-%s/part-%d.json",
        "area_id",
        "network",
        selection,
        "file_no",
    )
    with publish(spark, path, totals=totals and totals.get) as version:
        files_df = arrays_df.select(*TIMETABLE_KEYS, file_path.alias("path"), "value")
        write_files(
            files_df,
            Folder.at(spark, version.folder),
            f"{version.folder}/{_CATALOGUE_PATH}",
        )


def read_listed_arrays(files_df: DataFrame, folder: str) -> DataFrame:
    """Replace each row's relative ``path`` with that file's parsed ``entries``. Fail on missing or malformed files."""
    bodies_df = read_files(files_df, Folder.at(files_df.sparkSession, folder))
    entries = from_json("body", f"array<{ENTRY_TYPE}>", {"mode": "FAILFAST"})
    return bodies_df.withColumn("entries", entries).drop("path", "body")


def read_timetable_arrays(spark: SparkSession, path: str, **filters: Any) -> DataFrame:
    """Read the output of :func:`write_timetable_arrays` as one row per file, with timetable keys and ``entries``.

    With ``filters`` on the keys, such as ``area_id=7``, only the files of matching timetables are opened.
    """
    folder = get_current_version(spark, path).folder
    reader = spark.read.schema(
        "area_id long, network string, selection string, path string"
    )
    files_df = reader.parquet(f"{folder}/{_CATALOGUE_PATH}")
    for col_name, value in filters.items():
        files_df = files_df.where(col(col_name) == value)
    return read_listed_arrays(files_df, folder)


def _get_shard_id(key: Column, num_shards: int | None) -> Column:
    if num_shards is None:
        return url_encode(key.cast("string"))
    return pmod(xxhash64(key), lit(num_shards)).cast("string")


def write_timetable_lines(
    entries_df: DataFrame, path: str, key_cols: Sequence[str], *, sharded: bool = True
) -> None:
    """Publish entries as JSON Lines laid out for lookups by ``key_cols``.

    The first column determines the partition and the rest the sort order. One partition per area or route
    would create millions of small files, so values are hashed into shards unless ``sharded`` is false. Large
    partitions are written by multiple tasks.
    """
    spark = entries_df.sparkSession
    num_shards = get_shuffle_partitions(spark) if sharded else None
    lines_df = entries_df.withColumn(
        "folder", _get_shard_id(col(key_cols[0]), num_shards)
    )
    lines_df = lines_df.hint("rebalance", "folder").sortWithinPartitions(
        "folder", *key_cols
    )
    with publish(
        spark, path, schema=entries_df.schema.json(), key=key_cols[0], shards=num_shards
    ) as version:
        lines_df.write.partitionBy("folder").options(**_KEEP_NULLS_OPTIONS).json(
            version.folder
        )


def read_timetable_lines(spark: SparkSession, path: str, **filters: Any) -> DataFrame:
    """Read published JSON Lines, with optional equality ``filters`` such as ``area_id=7``.

    Filtering on the partition key prunes the scan to a single partition.
    """
    version = get_current_version(spark, path)
    schema = StructType.fromJson(json.loads(version.manifest["schema"]))
    columns = schema.fieldNames()
    lines_df = spark.read.schema(schema.add("folder", "string")).json(
        version.folder, mode="FAILFAST"
    )
    for col_name, value in filters.items():
        typed_value = lit(value).cast(schema[col_name].dataType)
        lines_df = lines_df.where(col(col_name) == typed_value)
        if col_name == version.manifest["key"]:
            # Spark reads an empty-string partition value as null.
            shard_id = coalesce("folder", lit(""))
            lines_df = lines_df.where(
                shard_id == _get_shard_id(typed_value, version.manifest["shards"])
            )
    return lines_df.select(*columns)
