"""Streaming jobs for viewer probes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    lit,
    stack,
    struct,
    unix_micros,
    unix_seconds,
    when,
)

from tripweave.functions.clock import DAY_S, HOUR_S, count_elapsed_periods
from tripweave.operators.frames import (
    ENTER,
    EXIT,
    PROBE_ORDER,
    build_frames,
    diff_snapshots,
)
from tripweave.operators.positions import running_trips
from tripweave.operators.trajectories import DEFAULT_TIME_AXIS, TimeAxis
from tripweave.scaling import ordering
from tripweave.scaling.joins import lookup_join
from tripweave.scaling.scratch import materialize
from tripweave.scaling.sizing import has_large_groups
from tripweave.sources.appended_table import AppendedTable
from tripweave.sources.keyed_table import KeyedTable
from tripweave.streaming.maintain import MaintainedTable

POSITIONS_SCHEMA = (
    "probe_id long, file_id long, entry_no int, area_id long, network string, type string, "
    "trip_id string, direction string, pos double"
)
SESSIONS_SCHEMA = "probe_id long, session_id long, sent_at timestamp, area_id long, probe_s double, batch_id long"
TRIP_CHANGES_SCHEMA = (
    "probe_id long, area_id long, trip_id string, session_id long, change string"
)
DEMAND_SCHEMA = "area_id long, sent_date date, service_hour int, requests long, sessions long, hovers long"

SESSION_IDLE_TIMEOUT_S = 1800


def maintain_probe_positions(
    probes_df: DataFrame,
    segments_df: DataFrame,
    folder: str,
    lateness_s: int | None = None,
) -> MaintainedTable:
    """Maintain the positions of the running vehicles in each probe's frame, deduplicating redelivered probes.

    With ``lateness_s``, deduplication state is retained only that long, and later probes are quarantined.
    """
    table = AppendedTable(
        probes_df.sparkSession, f"{folder}/positions", POSITIONS_SCHEMA
    )
    segments_df = materialize(segments_df)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materializing gives Spark size statistics, so a small batch is broadcast and the segments are not shuffled.
        table.append(build_frames(segments_df, materialize(batch_df)), batch_id)

    if lateness_s is None:
        return MaintainedTable(
            probes_df.dropDuplicates(["probe_id"]), folder, merge_batch, table.read
        )
    return MaintainedTable(probes_df, folder, merge_batch, table.read).with_watermark(
        "sent_at", lateness_s
    )


def _compute_trip_changes(
    transitions_df: DataFrame, intervals_df: DataFrame
) -> DataFrame:
    """Return the trips that enter or exit between each probe's ``previous`` and current ``view``."""
    stacked_views = stack(lit(2), lit(ENTER), "view", lit(EXIT), "previous").alias(
        "change", "shown"
    )
    views_df = transitions_df.select("*", stacked_views).select(
        "probe_id", "session_id", "change", "shown.area_id", "shown.probe_s"
    )
    running_df = running_trips(intervals_df, views_df).select(
        "probe_id", "area_id", "trip_id", "session_id", "change"
    )
    return diff_snapshots(running_df, ["probe_id", "area_id", "trip_id"]).distinct()


def get_probe_state_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the state table of :func:`maintain_session_trip_changes`: probes a new arrival may follow or precede."""
    return KeyedTable(
        spark,
        f"{folder}/sessions",
        SESSIONS_SCHEMA,
        ["probe_id"],
        bucket_by=["session_id"],
    )


def _find_expired_probes(
    state_df: DataFrame, batch_id: int, retention_s: int
) -> DataFrame:
    """Return the probes sent more than ``retention_s`` before the latest probe reflected in the watermark.

    Spark detects a batch's late rows using the event times of all batches before the previous one, even on replay.
    """
    sent_s = unix_seconds("sent_at")
    max_sent_s = (
        state_df.where(col("batch_id") < batch_id - 1).agg(F.max(sent_s)).first()[0]
    )
    return state_df.where(sent_s < lit(max_sent_s).cast("long") - retention_s)


def maintain_session_trip_changes(
    probes_df: DataFrame,
    segments_df: DataFrame,
    folder: str,
    lateness_s: int | None = None,
    idle_timeout_s: int = SESSION_IDLE_TIMEOUT_S,
) -> MaintainedTable:
    """Maintain the trips that start or stop running between consecutive frames of a session.

    Each micro-batch recomputes only its new probes and those whose predecessor changed, which handles out-of-order
    arrivals. This requires keeping every probe in state.

    With ``lateness_s``, probes later than that are quarantined, and a session resets after a gap of more than
    ``idle_timeout_s``. A probe is then evicted from state once it can no longer be the predecessor of an on-time probe.
    """
    spark = probes_df.sparkSession
    changes_table = KeyedTable(
        spark,
        f"{folder}/changes",
        TRIP_CHANGES_SCHEMA,
        ["probe_id"],
        bucket_by=["session_id"],
    )
    state_table = get_probe_state_table(spark, folder)
    intervals_df = materialize(
        segments_df.select("area_id", "trip_id", "start_s", "end_s").dropna().distinct()
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_keys_df = batch_df.select("session_id").distinct()
        state_df = state_table.read_near(batch_keys_df)
        existing_df = lookup_join(
            state_df, batch_keys_df, ["session_id"], "left_semi", spread_by=["probe_id"]
        )
        new_df = (
            batch_df.drop("hover_trip_id")
            .distinct()
            .join(existing_df, "probe_id", "left_anti")
        )
        combined_df = materialize(
            existing_df.unionByName(
                new_df.withColumn("is_new", lit(True)), allowMissingColumns=True
            )
        )
        lagged_df = ordering.in_order(
            combined_df.withColumn(
                "view", struct("area_id", "probe_s", "sent_at", "is_new")
            ),
            ["session_id"],
            PROBE_ORDER,
            split=has_large_groups(combined_df, ["session_id"]),
            previous=ordering.previous("view"),
        )
        transitions_df = lagged_df.where(col("is_new") | col("previous.is_new"))
        expired_df = None
        if lateness_s is not None:
            gap_us = unix_micros("sent_at") - unix_micros("previous.sent_at")
            transitions_df = transitions_df.withColumn(
                "previous", when(gap_us <= idle_timeout_s * 1_000_000, col("previous"))
            )
            expired_df = _find_expired_probes(
                state_df, batch_id, lateness_s + idle_timeout_s
            )
        # Write the state last: until it is committed, a replayed batch recomputes the same changes.
        changes_table.merge(
            _compute_trip_changes(transitions_df, intervals_df),
            cleared=transitions_df.where(col("is_new").isNull()),
        )
        state_table.merge(
            combined_df.where("is_new").withColumn("batch_id", lit(batch_id)),
            cleared=expired_df,
        )

    table = MaintainedTable(probes_df, folder, merge_batch, changes_table.read)
    return table if lateness_s is None else table.with_watermark("sent_at", lateness_s)


def maintain_probe_demand(
    probes_df: DataFrame, folder: str, time_axis: TimeAxis = DEFAULT_TIME_AXIS
) -> MaintainedTable:
    """Maintain request, distinct session and hover counts per area, UTC request date and requested service hour.

    Structured Streaming does not support distinct aggregations, so each probe is unpivoted into a request row and a
    session row, which are deduplicated and then counted. This also spreads a busy area's state across partitions.
    """
    keys = ["area_id", "sent_date", "service_hour"]
    table = KeyedTable(probes_df.sparkSession, f"{folder}/demand", DEMAND_SCHEMA, keys)
    null_col = lit(None)
    unpivoted_df = probes_df.where(
        col("probe_s").between(time_axis.start_s, time_axis.end_s)
    ).select(
        "area_id",
        date_from_unix_date(
            count_elapsed_periods(unix_seconds("sent_at"), DAY_S)
        ).alias("sent_date"),
        count_elapsed_periods("probe_s", HOUR_S).alias("service_hour"),
        stack(
            lit(2),
            "probe_id",
            "hover_trip_id",
            null_col,
            null_col,
            null_col,
            "session_id",
        ).alias("probe_id", "hover_trip_id", "session_id"),
    )
    counts_df = (
        unpivoted_df.distinct()
        .groupBy(*keys)
        .agg(
            count("probe_id").alias("requests"),
            count("session_id").alias("sessions"),
            count("hover_trip_id").alias("hovers"),
        )
    )
    return MaintainedTable.of_totals(counts_df, folder, table)
