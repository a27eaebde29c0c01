"""Service aggregates over the whole feed period.

Trips are pre-aggregated per shared calendar before being combined with its dates, which avoids
exploding to one row per trip and date.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    count_if,
    create_map,
    date_add,
    date_sub,
    desc,
    explode,
    greatest,
    grouping_id,
    lit,
    posexplode,
    replace,
    struct,
)

from tripweave.operators.calendar import SharedCalendars, build_shared_calendars
from tripweave.operators.calls import Calls
from tripweave.operators.routes import route_details
from tripweave.scaling.joins import lookup_join
from tripweave.scaling.ordering import get_top_n_per_key

UNKNOWN, ALL = "unknown", "all"


def build_route_calendars(
    trips: DataFrame, calendar_dates: DataFrame
) -> SharedCalendars:
    """Build shared calendars whose members include each trip's minimum ``route_id``."""
    return build_shared_calendars(
        trips, calendar_dates, ["trip_id"], F.min("route_id").alias("route_id")
    )


def _with_route_details(df: DataFrame, routes: DataFrame, spread_by: str) -> DataFrame:
    return lookup_join(
        df, route_details(routes), ["route_id"], "left", spread_by=[spread_by]
    )


def service_rollup(
    calls: Calls, calendars: SharedCalendars, routes: DataFrame
) -> DataFrame:
    """Roll up runs, calls and vehicle seconds by date, agency and mode, with subtotals at each ``level``."""
    dimensions = ["date", "agency_id", "route_type"]
    sum_exprs = [F.sum(name).alias(name) for name in ("runs", "calls", "vehicle_s")]
    trips = calls.spans(counted=True).join(calendars.members, "trip_id")
    route_totals = (
        trips.withColumns(
            {
                "runs": lit(1),
                "vehicle_s": greatest(col("end_s") - col("start_s"), lit(0)),
            }
        )
        .groupBy("calendar_id", "route_id")
        .agg(*sum_exprs)
    )
    enriched = _with_route_details(route_totals, routes, "calendar_id").fillna(
        UNKNOWN, ["agency_id", "route_type"]
    )
    daily_totals = (
        calendars.on_each_date(enriched, spread_by=["route_id"])
        .groupBy("service_date", "agency_id", "route_type")
        .agg(*sum_exprs)
        .withColumn("date", replace(col("service_date").cast("string"), lit("-")))
    )
    level = (len(dimensions) - bit_count(grouping_id())).alias("level")
    rolled_up = (
        daily_totals.rollup(*dimensions).agg(level, *sum_exprs).fillna(ALL, dimensions)
    )
    return rolled_up.select("level", *dimensions, "runs", "calls", "vehicle_s")


def find_busiest_stops(
    calls: Calls, calendars: SharedCalendars, routes: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each agency's ``top_n`` stops by total calls across all dates."""
    day_counts = calendars.dates.groupBy("calendar_id").agg(count("*").alias("days"))
    daily_calls = (
        calls.join_trips(calls.distinct(), calendars.members)
        .groupBy("calendar_id", "route_id", "stop_id")
        .count()
    )
    weighted = lookup_join(
        daily_calls, day_counts, ["calendar_id"], spread_by=["stop_id"]
    )
    totals = (
        _with_route_details(weighted, routes, "stop_id")
        .where(col("agency_id").isNotNull())
        .groupBy("agency_id", "stop_id")
        .agg(F.sum(col("count") * col("days")).alias("calls"))
    )
    top_stops = get_top_n_per_key(
        totals, ["agency_id"], [desc("calls"), "stop_id"], top_n
    )
    return top_stops.select("agency_id", "rank", "stop_id", "calls")


def _compute_running_trip_deltas(
    calls: Calls, calendars: SharedCalendars, routes: DataFrame
) -> DataFrame:
    """Compute the net ``change`` in running trips (starts minus ends) per calendar, agency and second."""
    delta_by_time = create_map("start_s", lit(1), "end_s", lit(-1))
    deltas = (
        calls.spans()
        .where(col("start_s") < col("end_s"))
        .join(calendars.members, "trip_id")
        .select(
            "calendar_id", "route_id", explode(delta_by_time).alias("time_s", "change")
        )
    )
    return (
        _with_route_details(deltas, routes, "time_s")
        .where(col("agency_id").isNotNull())
        .groupBy("calendar_id", "agency_id", "time_s")
        .agg(F.sum("change").alias("change"))
        .where(col("change") != 0)
    )


def peak_vehicles(
    calls: Calls, calendars: SharedCalendars, routes: DataFrame
) -> DataFrame:
    """Compute the ``peak`` number of concurrent trips per date and agency, and the first second it occurs.

    Starts and ends are netted per second, which bounds the running-sum window even for the largest agency.
    Each week's dates are pivoted into seven columns, so the row count scales with weeks rather than dates.
    """
    day_cols = [f"day_{weekday}" for weekday in range(7)]
    weekday = F.weekday("service_date")
    weeks = calendars.dates.groupBy(
        "calendar_id", date_sub("service_date", weekday).alias("monday")
    ).agg(
        *(count_if(weekday == index).alias(day) for index, day in enumerate(day_cols))
    )
    week_keys = ["monday", "agency_id"]
    running_window = (
        Window.partitionBy(*week_keys)
        .orderBy("time_s")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    peak_exprs = (
        F.max(struct(col(day).alias("peak"), (-col("time_s")).alias("earliness")))
        for day in day_cols
    )
    peaks = (
        lookup_join(
            _compute_running_trip_deltas(calls, calendars, routes),
            weeks,
            ["calendar_id"],
            spread_by=["time_s"],
        )
        .groupBy(*week_keys, "time_s")
        .agg(*(F.sum(col("change") * col(day)).alias(day) for day in day_cols))
        .withColumns({day: F.sum(day).over(running_window) for day in day_cols})
        .groupBy(*week_keys)
        .agg(array(*peak_exprs).alias("peaks"))
        .select(*week_keys, posexplode("peaks").alias("weekday", "top"))
    )
    return peaks.where(col("top.peak") > 0).select(
        date_add("monday", "weekday").alias("service_date"),
        "agency_id",
        "top.peak",
        (-col("top.earliness")).alias("peak_s"),
    )
