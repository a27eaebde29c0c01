"""A Parquet table partitioned by service date, where each partition can be written or overwritten independently."""

import datetime
import itertools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tripweave.scaling.concurrency import run_concurrently
from tripweave.sources.versions import publish, iter_published_versions

_MAX_CONCURRENT_DATES = 7


@dataclass(frozen=True)
class DatedTable:
    """Stores date partitions as published versions under ``path``. Each date is read from its latest version.

    ``schema`` must have a ``service_date date`` column.
    """

    spark: SparkSession
    path: str
    schema: str

    def finished_dates(self) -> set[datetime.date]:
        """Return the committed dates, including those with no rows."""
        versions = iter_published_versions(self.spark, self.path)
        return {
            datetime.date.fromisoformat(day)
            for version in versions
            for day in version.manifest["dates"]
        }

    def write(self, df: DataFrame, dates: Sequence[datetime.date]) -> None:
        """Atomically overwrite the partitions for ``dates`` with the matching rows of ``df``.

        ``df`` is evaluated once per date, so it should come from a materialized table without a shuffle. Writing all
        dates in a single job would sort, and therefore spill, every date's copy of the rows.
        """
        with publish(
            self.spark, self.path, dates=[day.isoformat() for day in dates]
        ) as version:

            def write_partition(day: datetime.date) -> None:
                partition_df = df.where(col("service_date") == day).drop("service_date")
                partition_df.write.parquet(
                    f"{version.folder}/service_date={day.isoformat()}",
                    compression="zstd",
                )

            for date_batch in itertools.batched(
                dict.fromkeys(dates), _MAX_CONCURRENT_DATES
            ):
                run_concurrently(self.spark, write_partition, date_batch)

    def read(self) -> DataFrame:
        """Return the rows of all committed dates. Filters on ``service_date`` use partition pruning."""
        df = self.spark.read.schema(self.schema).parquet()
        seen_dates: set[str] = set()
        for version in iter_published_versions(self.spark, self.path):
            active_dates = sorted(set(version.manifest["dates"]) - seen_dates)
            seen_dates.update(active_dates)
            if active_dates:
                version_df = self.spark.read.schema(self.schema).parquet(version.folder)
                dates = [datetime.date.fromisoformat(day) for day in active_dates]
                df = df.unionByName(version_df.where(col("service_date").isin(dates)))
        return df
