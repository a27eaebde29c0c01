"""Read and write feed tables as CSV with headers. ``NAME.txt`` is a single file or a directory of files."""

import warnings
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tripweave.schemas import FEED_COLUMNS, REQUIRED_FEED_COLUMNS
from tripweave.sources.csv_records import FAULTS_SCHEMA, read_csv
from tripweave.sources.versions import get_current_version, publish

# RFC 4180 quoting, with whitespace preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Gzip is not splittable, so each file is read by a single task.
_RECORDS_PER_GZIP = 500_000


class MalformedFeedWarning(UserWarning):
    """Issued when a feed table contains malformed lines."""


def read_feed_table(
    spark: SparkSession,
    folder: str,
    name: str,
    quarantine_dir: str | None = None,
    columns: Collection[str] | None = None,
) -> DataFrame:
    """Read a table, or only the given ``columns``, as strings by header name. See :func:`read_csv` for the dialect.

    A missing optional column is filled with nulls, and a missing required column raises ValueError. Malformed lines do
    not fail the read. They are counted in a warning and published to ``quarantine_dir``, replacing the previous run's.
    """
    path = f"{folder}/{name}.txt"
    df, faults_df = read_csv(spark, path, columns)
    missing_columns = [
        column for column in columns or FEED_COLUMNS[name] if column not in df.columns
    ]
    if missing_required := [
        column for column in missing_columns if column in REQUIRED_FEED_COLUMNS[name]
    ]:
        raise ValueError(f"{path} has no column {', '.join(missing_required)}")
    fault_counts = (
        {} if faults_df is None else dict(faults_df.groupBy("fault").count().collect())
    )
    if fault_counts:
        warnings.warn(
            f"{path} has damaged lines: {fault_counts}",
            MalformedFeedWarning,
            stacklevel=2,
        )
    if quarantine_dir:
        with publish(spark, f"{quarantine_dir}/{name}", lines=fault_counts) as version:
            if fault_counts:
                faults_df.write.parquet(version.folder)
    return df.withColumns(
        {column: lit(None).cast("string") for column in missing_columns}
    )


def read_quarantined_lines(
    spark: SparkSession, quarantine_dir: str, name: str
) -> DataFrame:
    """Return the ``file``, ``line_no``, ``fault`` and raw ``line`` of each malformed line from a table's last read."""
    return spark.read.schema(FAULTS_SCHEMA).parquet(
        get_current_version(spark, f"{quarantine_dir}/{name}").folder
    )


def write_feed_table(
    df: DataFrame, folder: str, name: str, *, compressed: bool = False
) -> None:
    """Write all columns of a table to a new ``NAME.txt`` directory of CSV files, optionally gzip-compressed."""
    gzip_options = (
        {"compression": "gzip", "maxRecordsPerFile": _RECORDS_PER_GZIP}
        if compressed
        else {}
    )
    df.write.options(lineSep="\n", **_CSV_OPTIONS, **gzip_options).csv(
        f"{folder}/{name}.txt"
    )
