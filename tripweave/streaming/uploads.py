"""Streaming ingestion of timetable uploads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tripweave.operators.published import explode_entries, parse_bodies
from tripweave.scaling.scratch import materialize
from tripweave.schemas import ENTRY_TYPE, SCHEMAS
from tripweave.sources.keyed_table import KeyedTable
from tripweave.streaming.maintain import MaintainedTable

LINE_KEYS = ("area_id", "network", "type")
CURRENT_FILES_SCHEMA = f"file_id long, area_id long, network string, type string, entries array<{ENTRY_TYPE}>"


def get_upload_quarantine_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the quarantine table of malformed uploads, including their raw bodies."""
    return KeyedTable(
        spark, f"{folder}/quarantine", SCHEMAS["timetable_files"], ["file_id"]
    )


def maintain_current_timetables(uploads_df: DataFrame, folder: str) -> MaintainedTable:
    """Maintain the entries of the latest valid upload per area and line. Malformed uploads are quarantined."""
    spark = uploads_df.sparkSession
    current_table = KeyedTable(
        spark, f"{folder}/current", CURRENT_FILES_SCHEMA, LINE_KEYS
    )
    quarantine_table = get_upload_quarantine_table(spark, folder)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = materialize(parse_bodies(batch_df))
        valid_df = parsed_df.where(col("entries").isNotNull())
        quarantine_table.merge(
            batch_df.join(valid_df.select("file_id"), "file_id", "left_anti")
        )
        candidates_df = valid_df.select(*LINE_KEYS, "file_id").union(
            current_table.read_near(valid_df).select(*LINE_KEYS, "file_id")
        )
        latest_df = candidates_df.groupBy(*LINE_KEYS).agg(
            F.max("file_id").alias("file_id")
        )
        current_table.merge(valid_df.join(latest_df, "file_id", "left_semi"))

    return MaintainedTable(
        uploads_df, folder, merge_batch, lambda: explode_entries(current_table.read())
    )
