"""An append-only Parquet table, written in numbered batches."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tripweave.sources.versions import (
    delete_superseded_versions,
    publish,
    iter_published_versions,
    get_version_dir,
)


@dataclass(frozen=True)
class AppendedTable:
    """Stores batches as published versions under ``path``. The latest manifest lists the active parts.

    Compaction is tiered: once a level reaches ``parts_per_level`` parts, they are compacted into one part of the next
    level. Both the part count and the write amplification therefore grow logarithmically with the number of batches.
    """

    spark: SparkSession
    path: str
    schema: str
    parts_per_level: int = 16

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch. Replaying the last committed ``batch_id`` is a no-op."""
        manifest = self._manifest()
        if manifest["batch_id"] == batch_id:
            return
        levels, level = manifest["levels"], 0
        while level < len(levels) and len(levels[level]) + 1 >= self.parts_per_level:
            df = df.unionByName(self._read(levels[level]))
            levels[level], level = [], level + 1
        if level == len(levels):
            levels.append([])
        with publish(
            self.spark, self.path, batch_id=batch_id, levels=levels
        ) as version:
            df.write.parquet(version.folder)
            levels[level].append(version.number)
        delete_superseded_versions(
            self.spark, self.path, {number for level in levels for number in level}
        )

    def read(self) -> DataFrame:
        """Return the rows of all committed batches."""
        return self._read(
            [number for level in self._manifest()["levels"] for number in level]
        )

    def _manifest(self) -> dict:
        for version in iter_published_versions(self.spark, self.path):
            return version.manifest
        return {"batch_id": None, "levels": []}

    def _read(self, versions: list[int]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *(get_version_dir(self.path, number) for number in versions)
        )
