"""Determine which trips run on which dates.

Any ``calendar_dates`` row activates its service, regardless of ``exception_type``. Filter that table
first to honour removals; :func:`compute_removal_impact` reports how many trips this would affect.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    bool_and,
    bool_or,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    count_if,
    date_add,
    datediff,
    floor,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    substr,
    to_json,
    transform,
    when,
)

from tripweave.functions.parsing import parse_date, parse_service_date
from tripweave.scaling.joins import lookup_join
from tripweave.scaling.scratch import materialize

EXCEPTION_TYPE_REMOVED = "2"


def get_services_on_date(calendar_dates: DataFrame, date: str) -> DataFrame:
    """Return the distinct ``service_id`` values listed for a ``yyyyMMdd`` date."""
    parse_service_date(date)
    services = calendar_dates.where(
        (col("date") == date) & col("service_id").isNotNull()
    )
    return services.select("service_id").distinct()


def filter_active_trips(trips: DataFrame, services: DataFrame) -> DataFrame:
    """Return the ``trips`` rows that have a non-null id and run on one of the given services."""
    valid_trips = trips.where(col("trip_id").isNotNull())
    return lookup_join(
        valid_trips, services, ["service_id"], "left_semi", spread_by=["trip_id"]
    )


def select_trip_ids(trips: DataFrame) -> DataFrame:
    """Select ``trip_id`` without deduplicating, which is sufficient for a semi-join."""
    return trips.select("trip_id")


def get_distinct_trips(trips: DataFrame, *group_cols: str) -> DataFrame:
    """Return the distinct combinations of ``group_cols`` and ``trip_id``, dropping rows with nulls."""
    return trips.select(*group_cols, "trip_id").dropna().distinct()


def get_feed_dates(calendar_dates: DataFrame) -> DataFrame:
    """Return every valid ``service_date`` in the calendar."""
    return (
        calendar_dates.select("date")
        .distinct()
        .select(parse_date("date").alias("service_date"))
        .dropna()
    )


def get_service_dates(calendar_dates: DataFrame) -> DataFrame:
    """Return one row per ``service_id`` and valid ``service_date``, flagged ``removed`` if any row is a removal."""
    parsed = calendar_dates.withColumn("service_date", parse_date("date"))
    return (
        parsed.dropna(subset=["service_id", "service_date"])
        .groupBy("service_id", "service_date")
        .agg(
            bool_or(col("exception_type").eqNullSafe(EXCEPTION_TYPE_REMOVED)).alias(
                "removed"
            )
        )
    )


def _has_multiple_services() -> Column:
    return F.min("service_id") != F.max("service_id")


class SharedCalendars(NamedTuple):
    """Trips grouped by the dates they run on."""

    members: DataFrame
    dates: DataFrame

    def on_each_date(self, df: DataFrame, *, spread_by: Sequence[str]) -> DataFrame:
        """Join on ``calendar_id`` to expand each row into one row per ``service_date`` of its calendar."""
        return lookup_join(df, self.dates, ["calendar_id"], spread_by=spread_by)


def build_shared_calendars(
    trips: DataFrame,
    calendar_dates: DataFrame,
    keys: Sequence[str] = ("trip_id",),
    *extra_aggs: Column
) -> SharedCalendars:
    """Assign each trip one ``calendar_id``, so that trips can be aggregated before being expanded by date.

    ``members`` has one row per non-null value of ``keys``, with its calendar and the ``extra_aggs``
    aggregates over its ``trips`` rows. Trips with one service share that service's calendar; a trip with
    multiple services gets its own calendar, the union of their dates. ``dates`` has one row per calendar
    and ``service_date``; ``removed`` is true if every service listed for that date was removed from it.
    """
    valid_trips = trips.dropna(subset=list(keys))
    shared_id = concat(lit("="), F.min("service_id"))
    is_multi_service = _has_multiple_services()
    calendar_id = when(is_multi_service, to_json(struct(*keys))).otherwise(shared_id)
    members = valid_trips.groupBy(*keys).agg(
        calendar_id.alias("calendar_id"),
        is_multi_service.alias("_several"),
        *extra_aggs
    )

    service_dates = get_service_dates(calendar_dates)
    shared_dates = service_dates.select(
        concat(lit("="), "service_id").alias("calendar_id"), "service_date", "removed"
    )
    multi_service_trips = members.where("_several").select(*keys, "calendar_id")
    calendar_services = lookup_join(
        valid_trips, multi_service_trips, keys, spread_by=["service_id"]
    ).select("calendar_id", "service_id")
    multi_service_dates = (
        lookup_join(
            calendar_services.distinct(),
            service_dates,
            ["service_id"],
            spread_by=["calendar_id"],
        )
        .groupBy("calendar_id", "service_date")
        .agg(bool_and("removed").alias("removed"))
    )
    return SharedCalendars(
        members.drop("_several"), shared_dates.unionByName(multi_service_dates)
    )


def get_trip_dates(trips: DataFrame, calendar_dates: DataFrame) -> DataFrame:
    """Return one row per ``service_date`` and active ``trip_id``, with the trip's minimum ``route_id`` on that date.

    Only trips with multiple services can have duplicate dates, so the rest skip the shuffle after expansion.
    """
    route_id = F.min("route_id").alias("route_id")
    valid_trips = trips.dropna(subset=["trip_id", "service_id"])
    by_trip = valid_trips.groupBy("trip_id").agg(
        route_id,
        F.min("service_id").alias("service_id"),
        _has_multiple_services().alias("several"),
    )

    def expand_by_date(trip_services: DataFrame) -> DataFrame:
        trip_dates = lookup_join(
            trip_services,
            get_service_dates(calendar_dates),
            ["service_id"],
            spread_by=["trip_id"],
        )
        return trip_dates.select("service_date", "trip_id", "route_id")

    multi_service_dates = expand_by_date(
        lookup_join(valid_trips, by_trip.where("several"), ["trip_id"], "left_semi")
    )
    return expand_by_date(by_trip.where("NOT several")).union(
        multi_service_dates.groupBy("service_date", "trip_id").agg(route_id)
    )


def _count_route_trips(
    trips: DataFrame, calendar_dates: DataFrame
) -> tuple[DataFrame, SharedCalendars]:
    calendars = build_shared_calendars(trips, calendar_dates, ("route_id", "trip_id"))
    return (
        calendars.members.groupBy("route_id", "calendar_id").agg(
            count("*").alias("trips")
        ),
        calendars,
    )


def _sum_trips_where(condition: Column) -> Column:
    return F.sum(when(condition, col("trips")).otherwise(0))


def compute_removal_impact(trips: DataFrame, calendar_dates: DataFrame) -> DataFrame:
    """Count, per date and route, the listed trips that run only on services removed on that date."""
    counts, calendars = _count_route_trips(trips, calendar_dates)
    return (
        calendars.on_each_date(counts, spread_by=["route_id"])
        .groupBy("service_date", "route_id")
        .agg(
            F.sum("trips").alias("listed_trips"),
            _sum_trips_where(~col("removed")).alias("running_trips"),
            _sum_trips_where(col("removed")).alias("removed_trips"),
        )
        .where(col("removed_trips") > 0)
    )


def compare_service_dates(
    trips: DataFrame, calendar_dates: DataFrame, days_apart: int = 7
) -> DataFrame:
    """Count, per date and route, the trips ``added``, ``dropped`` and ``kept`` versus ``days_apart`` days earlier."""
    counts, calendars = _count_route_trips(trips, calendar_dates)
    shifted_date = date_add("service_date", days_apart)
    feed_dates = get_feed_dates(calendar_dates)
    comparable_dates = feed_dates.intersect(feed_dates.select(shifted_date))
    active_flags = (
        calendars.dates.select(
            "calendar_id", posexplode(array("service_date", shifted_date))
        )
        .groupBy("calendar_id", col("col").alias("service_date"))
        .agg(
            bool_or(col("pos") == 0).alias("now"),
            bool_or(col("pos") == 1).alias("before"),
        )
    )
    is_active = col("now")
    was_active = col("before")
    changes = (
        lookup_join(counts, active_flags, ["calendar_id"], spread_by=["route_id"])
        .groupBy("service_date", "route_id")
        .agg(
            _sum_trips_where(is_active & ~was_active).alias("added"),
            _sum_trips_where(was_active & ~is_active).alias("dropped"),
            _sum_trips_where(is_active & was_active).alias("kept"),
        )
        .where((col("added") > 0) | (col("dropped") > 0))
    )
    # Safe to broadcast: there are only about 400,000 valid dates.
    return changes.join(broadcast(comparable_dates), "service_date", "left_semi")


def infer_weekly_patterns(calendar_dates: DataFrame) -> DataFrame:
    """Express each service's dates as a weekly pattern over a date range, plus ``added`` and ``removed`` dates.

    A weekday is in the pattern if the service runs on more than half of its occurrences in the range.
    ``same_as`` is the minimum ``service_id`` with identical dates. The arrays hold distinct valid dates, so
    their size is bounded.
    """
    start_date = F.min("service_date")
    end_date = F.max("service_date")

    def weekday_flag(weekday: int) -> Column:
        days_to_first = pmod(weekday - F.weekday(start_date), 7)
        occurrences = floor((datediff(end_date, start_date) - days_to_first) / 7) + 1
        return when(
            2 * count_if(F.weekday("service_date") == weekday) > occurrences, "1"
        ).otherwise("0")

    services = get_service_dates(calendar_dates).groupBy("service_id")
    services = services.agg(
        start_date.alias("start_date"),
        end_date.alias("end_date"),
        concat(*map(weekday_flag, range(7))).alias("weekdays"),
        sort_array(collect_list("service_date")).alias("dates"),
    )
    offsets = sequence(lit(0), datediff("end_date", "start_date"))
    date_range = transform(offsets, lambda offset: date_add("start_date", offset))
    expected_dates = F.filter(
        date_range, lambda day: substr("weekdays", F.weekday(day) + 1, lit(1)) == "1"
    )

    services = materialize(services)
    canonical_services = services.groupBy("dates").agg(
        F.min("service_id").alias("same_as")
    )
    return lookup_join(services, canonical_services, ["dates"]).select(
        "service_id",
        "start_date",
        "end_date",
        "weekdays",
        array_except("dates", expected_dates).alias("added"),
        array_except(expected_dates, "dates").alias("removed"),
        "same_as",
    )
