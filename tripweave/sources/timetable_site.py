"""Publish timetables as a static site that viewers can read without directory listings.

``index.jsonl`` has one row per timetable, with its transit line's ``type``, its ``service_date`` and the relative
paths of its ``files``. A path depends only on the timetable and the file number, so each publish replaces the
previous one. Live files are never modified in place, and a publish commits in four steps:

1. Tasks write new and changed files to a staging directory, under names unique to each task attempt.
2. The new index is renamed to ``index.next.jsonl``, which records every path about to be used.
3. Tasks rename the staged files to their final paths. This step is idempotent.
4. The new index is renamed to ``index.jsonl``.

An interrupted publish therefore never leaves a partial index or a partial file listed in it. Once step 3 has started,
the files may be a mix of both service dates until the next publish, which takes over the interrupted run's paths.

Output from earlier runs is never deleted: an obsolete file becomes an empty array and stays listed, and a removed
timetable stays in the index, empty and marked ``withdrawn``. Concurrent writers to one directory are not supported.
"""

import datetime
from collections.abc import Iterator
from contextlib import ExitStack
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    concat_ws,
    equal_null,
    explode,
    format_string,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    sort_array,
    struct,
    substring,
    when,
)

from tripweave import filesystem
from tripweave.scaling.scratch import materialize, scratch_scope
from tripweave.scaling.sizing import get_shuffle_partitions
from tripweave.schemas import TIMETABLE_KEYS
from tripweave.sources.task_files import Folder
from tripweave.sources.timetable_json import (
    ENTRIES_PER_FILE,
    read_listed_arrays,
    build_timetable_arrays,
)

INDEX = "index.jsonl"
NEXT_INDEX = "index.next.jsonl"
_INDEX_SCHEMA = (
    "area_id long, network string, selection string, type string, service_date date, files array<string>, "
    "changed boolean, withdrawn boolean, digest string, earlier_digest string, file_count long"
)


def _build_file_path() -> Column:
    """Build a file's relative path. The hash disambiguates IDs that differ only in case or path-unsafe characters."""
    slug = substring(regexp_replace("selection", "[^A-Za-z0-9]", ""), 1, 24)
    file_stem = concat_ws(
        "-", "network", slug, substring(sha2("selection", 256), 1, 32), "file_no"
    )
    return format_string("%d/%s.json", "area_id", file_stem)


def _get_timetables_to_index(
    timetables_df: DataFrame, folder: str, service_date: datetime.date
) -> DataFrame:
    """Return the requested and previously indexed timetables, with ``min_files`` covering their existing paths.

    ``earlier_digest`` is the digest of a timetable's entries on the last published date other than ``service_date``.
    Externally corrupted index rows are treated as missing, so publishing repairs them.
    """
    spark = timetables_df.sparkSession
    keys = list(TIMETABLE_KEYS)
    index_paths = [
        path
        for name in (INDEX, NEXT_INDEX)
        if filesystem.exists(spark, path := f"{folder}/{name}")
    ]
    index_df = (
        spark.read.schema(_INDEX_SCHEMA)
        .json(index_paths, mode="DROPMALFORMED")
        .dropna(subset=keys)
    )
    digest = when(col("service_date") == service_date, col("earlier_digest")).otherwise(
        col("digest")
    )
    previous_df = index_df.groupBy(*keys).agg(
        F.max(when(col("_metadata.file_name") == INDEX, digest)).alias(
            "earlier_digest"
        ),
        F.max("file_count").alias("min_files"),
    )
    active_df = timetables_df.withColumn("withdrawn", lit(False))
    return active_df.join(previous_df, keys, "full").fillna(
        {"withdrawn": True, "min_files": 1}
    )


def _stage_files(arrays_df: DataFrame, site: Folder, staging_dir: str) -> DataFrame:
    """Stage each ``value`` that differs from the file at ``path``, replacing it with its ``staged`` path or null."""

    def stage_if_changed(path: str, content: bytes) -> str | None:
        if site.holds(path, content):
            return None
        site.write(staged_path := f"{staging_dir}/{uuid4().hex}.part", content)
        return staged_path

    def stage_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents = (value.as_buffer().to_pybytes() for value in batch["value"])
            staged_paths = pa.array(
                map(stage_if_changed, batch["path"].to_pylist(), contents), pa.string()
            )
            yield batch.drop_columns("value").append_column("staged", staged_paths)

    sized_df = arrays_df.withColumn("size", octet_length("value"))
    return materialize(
        sized_df.mapInArrow(
            stage_batches, f"{sized_df.drop('value').schema.toDDL()}, staged string"
        )
    )


def _stage_index(
    timetables_df: DataFrame,
    files_df: DataFrame,
    service_date: datetime.date,
    folder: str,
    staging_dir: str,
) -> str:
    """Write the new index to the staging directory and return its path relative to ``folder``."""
    keys = list(TIMETABLE_KEYS)
    file_summary_df = files_df.groupBy(*keys).agg(
        sort_array(collect_list(struct("file_no", "path")))["path"].alias("files"),
        F.hex(bit_xor("digest")).alias("digest"),
        (F.max("file_no") + 1).alias("file_count"),
    )
    publish_cols = {
        "service_date": lit(service_date),
        "changed": ~equal_null("digest", "earlier_digest"),
    }
    index_df = materialize(
        timetables_df.drop("min_files")
        .join(file_summary_df, keys)
        .withColumns(publish_cols)
    )
    # The index must be a single file, so one task writes the already materialized rows.
    index_df.coalesce(1).sortWithinPartitions(*keys).write.json(
        f"{folder}/{staging_dir}/index", ignoreNullFields=False
    )
    (index_path,) = filesystem.list_data_files(
        timetables_df.sparkSession, f"{folder}/{staging_dir}/index"
    )
    return index_path.removeprefix(f"{folder}/")


def _commit_staged_files(files_df: DataFrame, site: Folder) -> None:
    """Rename staged files to their final paths. A retried task skips files that are already committed."""

    def commit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                try:
                    site.rename(row["staged"], row["path"])
                except OSError:
                    if (
                        site.size(row["staged"]) is not None
                        or site.size(row["path"]) != row["size"]
                    ):
                        raise
            yield batch

    staged_df = files_df.where(col("staged").isNotNull()).select(
        "staged", "path", "size"
    )
    repartitioned_df = staged_df.repartition(
        get_shuffle_partitions(files_df.sparkSession), "path"
    )
    repartitioned_df.mapInArrow(commit_batches, staged_df.schema).write.format(
        "noop"
    ).mode("append").save()


def publish_site(
    entries_df: DataFrame,
    timetables_df: DataFrame,
    folder: str,
    service_date: datetime.date,
    entries_per_file: int = ENTRIES_PER_FILE,
) -> None:
    """Publish the timetables (keys and ``type``) and their entries for one service date to ``folder``.

    The index marks a timetable as ``changed`` if its entries differ from those of the last other date published, so
    republishing a date is idempotent. Unchanged files are not rewritten, which keeps cached copies valid.
    """
    spark = entries_df.sparkSession
    staging_dir = f"staging-{uuid4().hex}"
    site = Folder.at(spark, folder)
    with scratch_scope(), ExitStack() as cleanup:
        cleanup.callback(
            filesystem.make_temporary_folder(spark, f"{folder}/{staging_dir}")
        )
        to_index_df = materialize(
            _get_timetables_to_index(timetables_df, folder, service_date)
        )
        arrays_df = build_timetable_arrays(
            entries_df, to_index_df, entries_per_file
        ).withColumn("path", _build_file_path())
        files_df = _stage_files(arrays_df, site, staging_dir)
        site.rename(
            _stage_index(to_index_df, files_df, service_date, folder, staging_dir),
            NEXT_INDEX,
        )
        _commit_staged_files(files_df, site)
        site.rename(NEXT_INDEX, INDEX)


def read_site(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per indexed file, with its timetable's index metadata and its ``entries``."""
    index_df = spark.read.schema(_INDEX_SCHEMA).json(
        f"{folder}/{INDEX}", mode="FAILFAST"
    )
    files_df = index_df.drop("digest", "earlier_digest", "file_count").withColumn(
        "path", explode("files")
    )
    return read_listed_arrays(files_df, folder)
