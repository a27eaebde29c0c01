"""Data quality checks for invalid or missing entries in the manually maintained stop aliases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from tripweave.functions.scales import get_axis_index
from tripweave.operators.axes import with_area_settings
from tripweave.operators.feed_checks import explode_problems, with_exists_flag
from tripweave.operators.proximity import ALIAS_RADIUS_M, within_distance
from tripweave.operators.stops import stop_locations, get_stop_match_keys
from tripweave.operators.timetables import (
    ALIAS_KEYS,
    BUS,
    RAIL,
    join_stop_times,
    deduplicate_aliases,
)
from tripweave.scaling.joins import lookup_join
from tripweave.scaling.scratch import materialize


def find_alias_problems(
    stop_aliases: DataFrame, areas: DataFrame, stops: DataFrame, stop_times: DataFrame
) -> DataFrame:
    """Return one row per alias and ``problem`` that would drop its stop from a drawing or misplace it."""
    aliases = stop_aliases.where(col("network").isin(BUS, RAIL))
    deduplicated = deduplicate_aliases(aliases).withColumnsRenamed(
        {"alias_id": "winner_id", "stop": "winner"}
    )
    flagged = lookup_join(aliases, deduplicated, ALIAS_KEYS)
    flagged = with_exists_flag(flagged, stops, "stop_id", "known")
    flagged = with_exists_flag(flagged, stop_times, "stop_id", "served")
    is_duplicate = col("alias_id") != col("winner_id")
    problem = explode_problems(
        unknown_stop=~col("known"),
        never_served=~col("served"),
        off_axis=get_axis_index("stop", "axis").isNull(),
        repeated=is_duplicate & (col("stop") == col("winner")),
        shadowed=is_duplicate & (col("stop") != col("winner")),
    )
    return with_area_settings(flagged, areas, "left", spread_by="alias_id").select(
        "alias_id", problem.alias("problem"), "area_id", "network", "stop", "stop_id"
    )


def missing_aliases(
    selected_trips: DataFrame,
    stop_times: DataFrame,
    stop_aliases: DataFrame,
    stops: DataFrame,
    radius_m: float = ALIAS_RADIUS_M,
) -> DataFrame:
    """Return the stop ids that are probably missing from an alias list, with the number of ``calls`` lost at each.

    A candidate is a stop served by ``selected_trips`` that has the same name in the feed as an aliased
    stop within ``radius_m``. The nearest match, ``like_stop_id``, provides the suggested ``stop`` name.
    """
    aliases = deduplicate_aliases(stop_aliases).drop("alias_id")
    call_counts = (
        join_stop_times(stop_times, materialize(selected_trips))
        .groupBy(*ALIAS_KEYS)
        .agg(count("*").alias("calls"))
    )
    stop_lookup = materialize(
        get_stop_match_keys(stops).join(stop_locations(stops), "stop_id")
    ).where(col("key") != "")
    unmatched = lookup_join(
        call_counts.join(aliases, list(ALIAS_KEYS), "left_anti"),
        stop_lookup,
        ["stop_id"],
    )
    pairs = within_distance(
        unmatched,
        lookup_join(aliases, stop_lookup, ["stop_id"]),
        radius_m,
        ["area_id", "network", "key"],
    )
    nearest = F.min(struct("distance_m", "stop_id_b", "stop_b"))
    return pairs.groupBy("area_id", "network", col("stop_id_a").alias("stop_id")).agg(
        nearest["stop_b"].alias("stop"),
        nearest["stop_id_b"].alias("like_stop_id"),
        nearest["distance_m"].alias("distance_m"),
        F.max("calls_a").alias("calls"),
    )
