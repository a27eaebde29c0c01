"""Data-loss metrics for the trips and stop times dropped between the feed and the timetables."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_remove,
    coalesce,
    col,
    lit,
    size,
    transform,
    when,
)

from tripweave.functions.parsing import is_time
from tripweave.operators import timetables
from tripweave.operators.axes import with_area_settings
from tripweave.operators.timetables import ALIAS_KEYS, ENTRY_KEYS
from tripweave.scaling.joins import prefilter_by_bitmap
from tripweave.scaling.scratch import materialize
from tripweave.scaling.sizing import is_broadcastable
from tripweave.schemas import TIMETABLE_KEYS

# Outcomes in order of precedence: a stop time is counted under the first one that applies.
STOP_TIME_OUTCOMES = ("unaliased", "untimed", "off_axis", "usable")


def _is_missing_time(text: Column | str) -> Column:
    return ~is_time(text).eqNullSafe(True)


def _build_aliased_selection(
    selected_trips: DataFrame, stop_times: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Apply :func:`build_aliased_trips` to a materialized selection of trips."""
    if not is_broadcastable(selected_trips):
        stop_times = prefilter_by_bitmap(stop_times, selected_trips, ["trip_id"])
    return timetables.build_aliased_trips(selected_trips, stop_times, aliases)


def build_timetables_with_metrics(
    selected_trips: DataFrame,
    stop_times: DataFrame,
    stop_aliases: DataFrame,
    observation: Observation,
) -> DataFrame:
    """Return the entries of :func:`build_area_timetables`; the first action fills ``observation`` with no extra scan.

    The metrics count ``entries``, ``unaliased_trips`` (trips that lose all their stop times), the ``calls`` of both,
    and how many of those calls are ``unaliased`` or ``untimed``. They are observed after the last shuffle, where
    Spark counts a retried task only once.
    """
    stop_names = (
        timetables.deduplicate_aliases(stop_aliases)
        .dropna(subset="alias_id")
        .drop("alias_id")
    )
    trips = _build_aliased_selection(
        materialize(selected_trips), stop_times, stop_names
    )
    trips = trips.withColumn("calls", size("stops")).withColumn(
        "stops", timetables.named_stops()
    )
    counts = {
        "entries": (size("stops") > 0).cast("int"),
        "unaliased_trips": (size("stops") == 0).cast("int"),
        "calls": col("calls"),
        "unaliased": col("calls") - size("stops"),
        "untimed": size(F.filter("stops", lambda stop: _is_missing_time(stop["time"]))),
    }
    metrics = (
        coalesce(F.sum(count), lit(0)).alias(name) for name, count in counts.items()
    )
    return timetables.drop_empty_trips(trips.observe(observation, *metrics)).drop(
        "calls"
    )


def compute_timetable_losses(
    expected_timetables: DataFrame,
    listed_trips: DataFrame,
    selected_trips: DataFrame,
    stop_times: DataFrame,
    stop_aliases: DataFrame,
    areas: DataFrame,
) -> DataFrame:
    """Count the trips and stop times remaining after each step, for each of ``expected_timetables``.

    ``listed_trips`` covers all dates, and ``selected_trips`` only the requested date. Stop times of the selected
    trips are totaled in ``calls`` and broken down by ``STOP_TIME_OUTCOMES``.
    """
    selected_trips = materialize(selected_trips)
    aliases = with_area_settings(
        timetables.deduplicate_aliases(stop_aliases), areas, "left", spread_by="stop_id"
    )
    on_axis = array_contains("axis", col("stop")).eqNullSafe(True).alias("on_axis")
    trips = _build_aliased_selection(
        selected_trips,
        stop_times,
        materialize(aliases.select(*ALIAS_KEYS, "alias_id", on_axis)),
    )

    def classify_call(call: Column) -> Column:
        alias = call["stop"]
        conditions = (
            alias["alias_id"].isNull(),
            _is_missing_time(call["time"]),
            ~alias["on_axis"],
            lit(True),
        )
        return coalesce(*map(when, conditions, STOP_TIME_OUTCOMES))

    call_count = size("fates")
    trip_counts = (
        trips.withColumn("fates", transform("stops", classify_call))
        .withColumns(
            {
                "calls": call_count,
                **{
                    outcome: call_count - size(array_remove("fates", outcome))
                    for outcome in STOP_TIME_OUTCOMES
                },
            }
        )
        .select(
            *ENTRY_KEYS,
            (col("unaliased") < col("calls")).cast("int").alias("entries"),
            "calls",
            *STOP_TIME_OUTCOMES
        )
    )
    step_counts = timetables.union_timetables(
        expected_timetables,
        listed_trips.withColumn("listed_trips", lit(1)),
        selected_trips.withColumn("active_trips", lit(1)),
        trip_counts,
    )
    count_columns = (
        "listed_trips",
        "active_trips",
        "entries",
        "calls",
        *STOP_TIME_OUTCOMES,
    )
    return step_counts.groupBy(*TIMETABLE_KEYS).agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in count_columns)
    )
