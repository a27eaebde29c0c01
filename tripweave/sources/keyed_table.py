"""A merge-on-read Parquet table that supports upserts and deletes without a full rewrite."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, pmod, rank, struct, xxhash64
from pyspark.sql.types import StructType

from tripweave import filesystem
from tripweave.scaling.sizing import get_shuffle_partitions
from tripweave.sources.versions import (
    delete_superseded_versions,
    publish,
    iter_published_versions,
    get_version_dir,
)

_BUCKET_COLUMN = "bucket_no"


@dataclass(frozen=True)
class KeyedTable:
    """Stores hash buckets, each a snapshot plus subsequent changes, as published versions under ``path``.

    A key may have multiple rows, and key comparison is null-safe. A merge replaces all rows of the keys
    it contains, so merges are idempotent and restarts are safe.

    Rows are bucketed by ``bucket_by``, which defaults to the keys and must be constant within a key. The bucket
    count is the number of shuffle partitions at table creation. A merge writes and compacts only the affected
    buckets, and the latest manifest lists the versions that make up each bucket.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    merges_per_snapshot: int = 16
    bucket_by: Sequence[str] = ()

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""
        buckets = self._buckets()
        self._write(
            self._conform(rows), buckets, "snapshot", replacing=range(len(buckets))
        )

    def merge(self, rows: DataFrame, cleared: DataFrame | None = None) -> None:
        """Upsert ``rows`` by key, and delete the keys that appear only in ``cleared``."""
        changes_df = self._conform(rows).withColumn("_deleted", lit(False))
        if cleared is not None:
            tombstones_df = cleared.select(
                *dict.fromkeys([*self.keys, *self.bucket_by]),
                lit(True).alias("_deleted"),
            )
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        buckets = self._buckets()
        self._write(changes_df, buckets, "merges")
        ids_to_compact = [
            bucket_id
            for bucket_id, bucket in enumerate(buckets)
            if len(bucket["merges"]) >= self.merges_per_snapshot
        ]
        if ids_to_compact:
            self._write(
                self._read(buckets, ids_to_compact),
                buckets,
                "snapshot",
                replacing=ids_to_compact,
            )

    def exists(self) -> bool:
        """Return whether the table has a published version."""
        return any(iter_published_versions(self.spark, self.path))

    def read(self) -> DataFrame:
        """Return the current state of the table.

        Later writes are not visible in the result, but may remove its files via :func:`delete_superseded_versions`.
        """
        buckets = self._buckets()
        return self._read(buckets, range(len(buckets)))

    def read_near(self, rows: DataFrame) -> DataFrame:
        """Like :meth:`read`, but pruned to the buckets that ``rows`` hash to."""
        buckets = self._buckets()
        return self._read(
            buckets,
            [
                row[0]
                for row in rows.select(self._bucket_of(len(buckets)))
                .distinct()
                .collect()
            ],
        )

    def _conform(self, rows: DataFrame) -> DataFrame:
        fields = StructType.fromDDL(self.schema)
        return rows.select(*(col(field.name).cast(field.dataType) for field in fields))

    def _bucket_of(self, num_buckets: int) -> Column:
        fields = StructType.fromDDL(self.schema)
        hash_cols = (
            col(name).cast(fields[name].dataType)
            for name in self.bucket_by or self.keys
        )
        return pmod(xxhash64(*hash_cols), lit(num_buckets))

    def _buckets(self) -> list[dict[str, list[int]]]:
        """Return the version numbers that hold each bucket's ``snapshot`` and ``merges``."""
        for version in iter_published_versions(self.spark, self.path):
            return version.manifest["buckets"]
        return [
            {"snapshot": [], "merges": []}
            for _ in range(get_shuffle_partitions(self.spark))
        ]

    def _write(
        self,
        rows: DataFrame,
        buckets: list[dict],
        part_type: str,
        replacing: Iterable[int] = (),
    ) -> None:
        with publish(self.spark, self.path, buckets=buckets) as version:
            columns = {
                _BUCKET_COLUMN: self._bucket_of(len(buckets)),
                "_version": lit(version.number).cast("long"),
            }
            rows.withColumns(columns).hint(
                "rebalance", _BUCKET_COLUMN
            ).write.partitionBy(_BUCKET_COLUMN).parquet(version.folder)
            for bucket_id in replacing:
                buckets[bucket_id] = {"snapshot": [], "merges": []}
            for name in filesystem.list_names(self.spark, version.folder):
                if name.startswith(f"{_BUCKET_COLUMN}="):
                    buckets[int(name.partition("=")[2])][part_type].append(
                        version.number
                    )
        active_versions = {
            number
            for bucket in buckets
            for numbers in bucket.values()
            for number in numbers
        }
        delete_superseded_versions(self.spark, self.path, active_versions)

    def _read(self, buckets: list[dict], bucket_ids: Sequence[int]) -> DataFrame:
        def get_paths(part_type: str) -> list[str]:
            parts = (
                (version, bucket_id)
                for bucket_id in bucket_ids
                for version in buckets[bucket_id][part_type]
            )
            return [
                f"{get_version_dir(self.path, version)}/{_BUCKET_COLUMN}={bucket_id}"
                for version, bucket_id in parts
            ]

        snapshot_paths = get_paths("snapshot")
        merge_paths = get_paths("merges")
        snapshot_df = self.spark.read.schema(self.schema).parquet(*snapshot_paths)
        if not merge_paths:
            return snapshot_df
        changes_df = self.spark.read.schema(
            f"{self.schema}, _deleted boolean, _version long"
        ).parquet(*merge_paths)
        changed_keys_df = changes_df.select(struct(*self.keys).alias("_key"))
        unchanged_df = snapshot_df.join(
            changed_keys_df, struct(*self.keys) == col("_key"), "left_anti"
        )
        if any(len(buckets[bucket_id]["merges"]) > 1 for bucket_id in bucket_ids):
            version_window = Window.partitionBy(*self.keys).orderBy(desc("_version"))
            changes_df = changes_df.withColumn(
                "_age", rank().over(version_window)
            ).where(col("_age") == 1)
        return unchanged_df.unionByName(
            changes_df.where(~col("_deleted")).select(*snapshot_df.columns)
        )
