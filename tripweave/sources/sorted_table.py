"""A Parquet table bucketed and sorted by one key, so that downstream jobs avoid shuffles and full scans."""

import json
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, xxhash64
from pyspark.sql.types import StructType

from tripweave import filesystem
from tripweave.scaling.joins import lookup_join
from tripweave.scaling.sizing import (
    has_large_groups,
    get_max_group_rows,
    get_shuffle_partitions,
)
from tripweave.sources.versions import Version, get_current_version, publish

ROW_GROUP_ROWS = 100_000
_PAGES_PER_ROW_GROUP = 20

# Maximum number of keys to push down as a scan filter. More keys would read most of the table anyway.
MAX_FILTER_KEYS = 1000


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table, and drop the table on exit without deleting its files.

    Spark needs a catalog table to track bucketing metadata.
    """
    name = f"tripweave_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _is_oversized(df: DataFrame, key: str, num_buckets: int) -> Column:
    """Return a predicate that matches skewed keys, which have too many rows for one task.

    Only the ``num_buckets`` largest keys are considered, since no other key can exceed the average bucket size.
    """
    skewed_keys_df = (
        df.groupBy(xxhash64(key))
        .count()
        .where(col("count") > get_max_group_rows(df.sparkSession))
    )
    return xxhash64(key).isin(
        [row[0] for row in skewed_keys_df.orderBy(desc("count")).take(num_buckets)]
    )


@dataclass(frozen=True)
class SortedTable:
    """Stores Spark buckets, sorted by key with a Bloom filter per row group, as published versions under ``path``.

    Joins, windows and aggregations on the key do not shuffle the table. A lookup reads only the buckets of its keys.
    Within a bucket, the sort order prunes the scan to a few pages of one row group, and the Bloom filter skips
    absent keys.

    Rows of skewed keys that are too large for one task go to an overflow directory, keeping their input partitioning.
    A table with overflow rows is shuffled like an unbucketed table, since those rows do not fit in any bucket.
    """

    spark: SparkSession
    path: str

    def write(
        self, df: DataFrame, key: str, row_group_rows: int = ROW_GROUP_ROWS
    ) -> None:
        """Overwrite the table with ``df``, using the session's shuffle partition count as the bucket count."""
        num_buckets = get_shuffle_partitions(self.spark)
        has_overflow = has_large_groups(df, [key])
        parquet_options = {
            "parquet.block.row.count.limit": row_group_rows,
            "parquet.page.row.count.limit": max(
                1, row_group_rows // _PAGES_PER_ROW_GROUP
            ),
            f"parquet.bloom.filter.enabled#{key}": True,
            f"parquet.bloom.filter.expected.ndv#{key}": max(1, row_group_rows // 4),
            # Parquet omits the Bloom filter for dictionary-encoded columns, and a dictionary is much larger to fetch.
            f"parquet.enable.dictionary#{key}": False,
        }
        manifest = {
            "schema": df.schema.json(),
            "key": key,
            "buckets": num_buckets,
            "overflows": has_overflow,
        }
        with publish(self.spark, self.path, **manifest) as version, _temp_table_name(
            self.spark
        ) as name:
            if has_overflow:
                is_oversized = _is_oversized(df, key, num_buckets)
                df, overflow_df = df.where(~is_oversized), df.where(is_oversized)
                overflow_df.sortWithinPartitions(key).write.options(
                    **parquet_options
                ).parquet(f"{version.folder}/overflow")
            writer = (
                df.repartition(num_buckets, key)
                .write.bucketBy(num_buckets, key)
                .sortBy(key)
                .options(**parquet_options)
            )
            writer.saveAsTable(
                name,
                "parquet",
                path=filesystem.absolute_path(self.spark, f"{version.folder}/buckets"),
            )

    def read(self) -> DataFrame:
        """Return all rows of the current version."""
        return reduce(
            DataFrame.union, self._parts(get_current_version(self.spark, self.path))
        )

    def lookup(self, keys: Collection | DataFrame) -> DataFrame:
        """Return the rows for ``keys``, a collection or single-column DataFrame. Null and duplicate keys are ignored.

        A small DataFrame of keys is collected and pushed down as a filter. A large one is repartitioned to match the
        buckets and semi-joined, so the table itself is never shuffled.
        """
        version = get_current_version(self.spark, self.path)
        key = version.manifest["key"]
        bucketed_df, *overflow_dfs = self._parts(version)
        if isinstance(keys, DataFrame):
            keys_df = keys.toDF(key).dropna().distinct()
            keys = [row[key] for row in keys_df.take(MAX_FILTER_KEYS + 1)]
            if len(keys) > MAX_FILTER_KEYS:
                matched_df = bucketed_df.join(
                    keys_df.repartition(version.manifest["buckets"], key),
                    key,
                    "left_semi",
                )
                overflow_matches = (
                    lookup_join(df, keys_df, [key], "left_semi") for df in overflow_dfs
                )
                return reduce(
                    DataFrame.unionByName, overflow_matches, matched_df
                ).select(*bucketed_df.columns)
        return reduce(DataFrame.union, overflow_dfs, bucketed_df).where(
            col(key).isin(list(keys))
        )

    def _parts(self, version: Version) -> list[DataFrame]:
        """Return the bucketed DataFrame, followed by the overflow DataFrame if there is one."""
        schema = StructType.fromJson(
            json.loads(version.manifest["schema"])
        ).toNullable()
        key = version.manifest["key"]
        num_buckets = version.manifest["buckets"]
        location = json.dumps(
            filesystem.absolute_path(self.spark, f"{version.folder}/buckets"),
            ensure_ascii=False,
        )
        with _temp_table_name(self.spark) as name:
            self.spark.sql(
                f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet "
                f"CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {num_buckets} BUCKETS LOCATION {location}"
            )
            parts = [self.spark.table(name)]
        if version.manifest["overflows"]:
            parts.append(
                self.spark.read.schema(schema).parquet(f"{version.folder}/overflow")
            )
        return parts
