"""Data quality checks to run on a feed before rendering."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    when,
)

from tripweave.functions.parsing import parse_integer, parse_time
from tripweave.operators.calendar import get_distinct_trips
from tripweave.operators.calls import deduplicate_trip_rows, has_oversized_trips
from tripweave.scaling import ordering
from tripweave.scaling.joins import lookup_join
from tripweave.scaling.sizing import has_large_groups, compute_num_partitions

STATUS_OK = "ok"
RAW_CALL_COLUMNS = ("trip_id", "stop_sequence", "stop_id", "departure_time")

CALLS_PER_TASK = 500_000


def with_exists_flag(
    rows: DataFrame, table: DataFrame, key: str, flag_column: str, *spread_by: str
) -> DataFrame:
    """Add a boolean ``flag_column`` indicating whether the row's ``key`` exists in ``table``."""
    existing_keys = (
        table.select(key).dropna().distinct().withColumn(flag_column, lit(True))
    )
    return lookup_join(rows, existing_keys, [key], "left", spread_by=spread_by).fillna(
        {flag_column: False}
    )


def explode_problems(**conditions: Column) -> Column:
    """Emit one row with the name of each condition that is true."""
    return explode(
        array_compact(
            array(*(when(condition, name) for name, condition in conditions.items()))
        )
    )


def validate_stop_times(
    stop_times: DataFrame, trips: DataFrame, stops: DataFrame
) -> DataFrame:
    """Deduplicate raw calls and add a ``copies`` count, parsed ``seq`` and ``time_s``, and a validation ``status``.

    The status is the first failed check, or ``STATUS_OK``. Otherwise valid calls that share a trip and
    sequence number are all marked ``conflict``, so ``trip_id`` and ``seq`` uniquely identify an accepted call.
    """
    raw_calls = with_exists_flag(
        stop_times.select(*RAW_CALL_COLUMNS), stops, "stop_id", "known_stop", "trip_id"
    )
    copies = count("*").alias("copies")
    split = has_large_groups(stop_times, ["trip_id"])
    if split:
        calls = with_exists_flag(
            raw_calls.groupBy(*raw_calls.columns).agg(copies),
            trips,
            "trip_id",
            "known_trip",
        )
    else:
        # The aggregation, join and window share one shuffle by trip. Each buffers all of a task's rows, so size the
        # partitions by row count; adaptive query execution would use their much smaller compressed size.
        num_partitions = compute_num_partitions(stop_times, CALLS_PER_TASK)
        known_trips = get_distinct_trips(
            trips.repartition(num_partitions, "trip_id")
        ).withColumn("known_trip", lit(True))
        by_trip = raw_calls.repartition(num_partitions, "trip_id")
        calls = (
            by_trip.groupBy(*raw_calls.columns)
            .agg(copies)
            .join(known_trips, "trip_id", "left")
        )
    failure_reason = (
        when(col("trip_id").isNull() | col("stop_id").isNull(), "missing_id")
        .when(col("seq").isNull(), "bad_sequence")
        .when(col("departure_time").isNotNull() & col("time_s").isNull(), "bad_time")
        .when(~col("known_trip").eqNullSafe(True), "unknown_trip")
        .when(~col("known_stop"), "unknown_stop")
    )
    parsed = calls.withColumns(
        {"seq": parse_integer("stop_sequence"), "time_s": parse_time("departure_time")}
    )
    with_valid_counts = ordering.in_order(
        parsed.withColumn("fault", failure_reason),
        ["trip_id", "seq"],
        ["stop_id", "departure_time", "stop_sequence"],
        split=split,
        rivals=ordering.group_sum_scan(col("fault").isNull().cast("int")),
    )
    status = coalesce("fault", when(col("rivals") > 1, "conflict"), lit(STATUS_OK))
    return with_valid_counts.select(
        *RAW_CALL_COLUMNS, "seq", "time_s", "copies", status.alias("status")
    )


def _count_values(table: DataFrame, column: str) -> DataFrame:
    return table.groupBy(col(column).alias("value")).agg(count("*").alias("row_count"))


def _count_key_variants(table: DataFrame, column: str) -> DataFrame:
    """Like ``_count_values``, but also return ``variants``, the number of distinct rows per key."""
    variants = table.groupBy(*(table[name] for name in table.columns)).agg(
        count("*").alias("_copies")
    )
    return variants.groupBy(col(column).alias("value")).agg(
        F.sum("_copies").alias("row_count"), count("*").alias("variants")
    )


def find_integrity_problems(
    stop_times: DataFrame,
    trips: DataFrame,
    calendar_dates: DataFrame,
    stops: DataFrame,
    routes: DataFrame,
) -> DataFrame:
    """Return one row per ``field``, ``problem`` and ``value``, with the affected ``row_count``.

    Each field is pre-aggregated to counts per value, so the join keys are unique.
    """
    value = col("value")

    def check_field(
        field: str,
        counts: DataFrame,
        reference: DataFrame | None = None,
        unmatched_label: str = "unknown",
        required: bool = True,
    ) -> DataFrame:
        problems = {"null": value.isNull()} if required else {}
        if "variants" in counts.columns:
            problems["repeated"] = (
                value.isNotNull() & (col("row_count") > 1) & (col("variants") == 1)
            )
            problems["conflicting"] = value.isNotNull() & (col("variants") > 1)
        if reference is not None:
            counts = counts.join(
                reference.toDF("match").distinct(), value == col("match"), "left"
            )
            problems[unmatched_label] = value.isNotNull() & col("match").isNull()
        return counts.select(
            lit(field).alias("field"),
            explode_problems(**problems).alias("problem"),
            coalesce(value, lit("")).alias("value"),
            "row_count",
        )

    reports = [
        check_field(
            "trips.trip_id",
            _count_key_variants(trips, "trip_id"),
            stop_times.select("trip_id"),
            "unused",
        ),
        check_field(
            "routes.route_id",
            _count_key_variants(routes, "route_id"),
            trips.select("route_id"),
            "unused",
        ),
        check_field("stops.stop_id", _count_key_variants(stops, "stop_id")),
        check_field(
            "stop_times.trip_id",
            _count_values(stop_times, "trip_id"),
            trips.select("trip_id"),
        ),
        check_field(
            "stop_times.stop_id",
            _count_values(stop_times, "stop_id"),
            stops.select("stop_id"),
        ),
        check_field(
            "trips.route_id",
            _count_values(trips, "route_id"),
            routes.select("route_id"),
        ),
        check_field(
            "trips.service_id",
            _count_values(trips, "service_id"),
            calendar_dates.select("service_id"),
        ),
        check_field(
            "stops.parent_station",
            _count_values(stops, "parent_station"),
            stops.select("stop_id"),
            required=False,
        ),
    ]
    return reduce(DataFrame.union, reports)


def trip_time_faults(stop_times: DataFrame) -> DataFrame:
    """Return the trips with stop sequence or time errors, with a count per error type."""
    split = has_oversized_trips(stop_times)
    raw_calls = stop_times.where(col("trip_id").isNotNull()).select(
        *RAW_CALL_COLUMNS, "arrival_time"
    )
    seq, time_s = col("seq"), col("time_s")
    calls = (
        deduplicate_trip_rows(raw_calls, split=split)
        .select(
            "trip_id",
            parse_integer("stop_sequence").alias("seq"),
            parse_time("departure_time").alias("time_s"),
            parse_time("arrival_time").alias("arrival_s"),
            col("departure_time").isNull().alias("missing"),
        )
        .withColumn("placed_s", when(seq.isNotNull(), time_s))
    )
    ordered = ordering.in_order(
        calls,
        ["trip_id"],
        ["seq", "time_s"],
        split=split,
        previous_seq=ordering.previous("seq"),
        next_seq=ordering.following("seq"),
        previous_s=ordering.previous_known("placed_s"),
    )
    checks = {
        "bad_sequences": seq.isNull(),
        "repeated_sequences": (seq == col("next_seq"))
        & ~seq.eqNullSafe(col("previous_seq")),
        "missing_times": col("missing"),
        "bad_times": ~col("missing") & time_s.isNull(),
        "early_departures": time_s < col("arrival_s"),
        "backward_steps": col("placed_s") < col("previous_s"),
    }
    counts = ordered.groupBy("trip_id").agg(
        *(count_if(condition).alias(name) for name, condition in checks.items())
    )
    return counts.where(greatest(*checks) > 0)
