"""Shared support for streaming jobs that merge a checkpointed stream into a table."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from tripweave.scaling.scratch import materialize, scratch_scope
from tripweave.sources.appended_table import AppendedTable
from tripweave.sources.keyed_table import KeyedTable


def get_late_rows_table(spark: SparkSession, folder: str, schema: str) -> AppendedTable:
    """Return the table where :meth:`MaintainedTable.with_watermark` quarantines late rows."""
    return AppendedTable(spark, f"{folder}/late", schema)


@dataclass(frozen=True)
class MaintainedTable:
    """A stream whose micro-batches are merged into a table.

    Spark replays the last micro-batch after a failure, so ``merge_batch`` must be idempotent, even if the
    previous attempt only partially completed.
    """

    stream: DataFrame
    folder: str
    merge_batch: Callable[[DataFrame, int], None]
    read: Callable[[], DataFrame]

    @classmethod
    def of_totals(
        cls, aggregated_df: DataFrame, folder: str, table: KeyedTable
    ) -> Self:
        """Maintain a streaming aggregation in a table by upserting the groups that each micro-batch updates."""
        return cls(
            aggregated_df,
            folder,
            lambda batch_df, batch_id: table.merge(batch_df),
            table.read,
        )

    def with_watermark(self, event_time_col: str, lateness_s: int) -> Self:
        """Deduplicate rows and quarantine those ``lateness_s`` or more behind the event time of earlier batches.

        A stateful aggregation counts the deliveries of each row, evicts the count once the watermark passes it, and
        drops rows already behind the watermark. The counts are unioned with the raw stream, so a row is new if all
        its deliveries are in this batch, and late if it has no count. Late rows and rows with a null event time go
        to :func:`get_late_rows_table` instead of being lost. This includes duplicates that arrive too late to detect.
        """
        columns = self.stream.columns
        quarantine_table = get_late_rows_table(
            self.stream.sparkSession, self.folder, self.stream.schema.toDDL()
        )
        watermarked_df = self.stream.where(
            col(event_time_col).isNotNull()
        ).withWatermark(event_time_col, f"{lateness_s} seconds")
        delivery_counts_df = watermarked_df.groupBy(*columns).agg(
            count("*").alias("_deliveries")
        )

        def route_batch(batch_df: DataFrame, batch_id: int) -> None:
            is_new = F.max("_deliveries") == count_if(col("_deliveries").isNull())
            flagged_df = materialize(
                batch_df.groupBy(*columns).agg(is_new.alias("_is_new"))
            )
            for condition, write_fn in (
                ("_is_new IS NULL", quarantine_table.append),
                ("_is_new", self.merge_batch),
            ):
                if not (
                    matching_df := flagged_df.where(condition).drop("_is_new")
                ).isEmpty():
                    write_fn(matching_df, batch_id)

        combined_df = delivery_counts_df.unionByName(
            self.stream, allowMissingColumns=True
        )
        return replace(self, stream=combined_df, merge_batch=route_batch)

    def start(self, **trigger_options) -> StreamingQuery:
        """Start the streaming query with any Spark trigger, such as ``processingTime="1 minute"``."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                self.merge_batch(batch_df, batch_id)

        return (
            self.stream.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(process_batch)
            .trigger(**trigger_options)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the query, and return the table's contents."""
        self.start(availableNow=True).awaitTermination()
        return self.read()
