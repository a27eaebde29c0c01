"""Predict the run time between two stops, for drafting timetables for new routes."""

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    expm1,
    get,
    greatest,
    least,
    lit,
    log1p,
    map_from_arrays,
    percentile_approx,
    when,
)

from tripweave.functions.clock import HOUR_S, SERVICE_DAY_LIMIT_S, count_elapsed_periods
from tripweave.models.holdout import is_held_out
from tripweave.operators.calls import Calls
from tripweave.operators.routes import route_details, trip_routes
from tripweave.operators.run_times import measure_hops
from tripweave.scaling.joins import lookup_join
from tripweave.scaling.scratch import materialize

# GTFS route types that get their own fitted curve: tram, metro, rail, bus and ferry.
MODES = ("0", "1", "2", "3", "4")
OTHER_MODE = "other"

# Knots of the piecewise linear spline of log time against log distance.
SPLINE_KNOTS_M = (500, 1500, 5000, 20000)

# Hops are binned by distance for training; each bin is about 2% wide.
BINS_PER_LOG_METRE = 50


def build_hop_examples(
    calls: Calls, trips: DataFrame, stops: DataFrame, routes: DataFrame
) -> DataFrame:
    """Return the hops that have a route, both stop locations and a non-negative ``run_s``, with their features."""
    trip_details = lookup_join(
        trip_routes(trips),
        route_details(routes),
        ["route_id"],
        "left",
        spread_by=["trip_id"],
    )
    mode = when(col("route_type").isin(*MODES), col("route_type")).otherwise(OTHER_MODE)
    trip_modes = trip_details.select(
        "trip_id", mode.alias("mode"), is_held_out("route_id").alias("held_out")
    )
    hops = measure_hops(calls, stops, trip_modes).where(
        (col("run_s") >= 0) & col("distance_m").isNotNull()
    )
    return hops.withColumn("hour", count_elapsed_periods("from_s", HOUR_S) % 24).drop(
        "from_s"
    )


def _spline_basis(log_m: Column) -> list[Column]:
    return [
        log_m,
        *(greatest(log_m - log1p(lit(knot)), lit(0.0)) for knot in SPLINE_KNOTS_M),
    ]


def _build_features(log_m: Column) -> list[Column]:
    basis = _spline_basis(log_m)
    by_mode = [
        when(col("mode") == mode, term).otherwise(0.0)
        for mode in MODES
        for term in (lit(1.0), *basis)
    ]
    by_hour = [(col("hour") == hour).cast("double") for hour in range(24)]
    return [*basis, *by_mode, *by_hour]


def _weighted_features(weights: list[float], log_m: Column) -> list[Column]:
    """Return the :func:`_build_features` terms that apply to a row's mode and hour, multiplied by their weights.

    A term for every mode and hour would make the generated code too large for the JVM to compile.
    """
    basis, hour = _spline_basis(log_m), col("hour")
    mode_terms = [lit(1.0), *basis]
    mode_weights = lit([0.0] * len(mode_terms) + weights[len(basis) : -24])
    start = coalesce(array_position(lit(list(MODES)), col("mode")), lit(0)).cast(
        "int"
    ) * len(mode_terms)
    return [
        *(weight * term for weight, term in zip(weights, basis)),
        *(
            get(mode_weights, start + offset) * term
            for offset, term in enumerate(mode_terms)
        ),
        when(~hour.between(0, 23), 0.0).otherwise(get(lit(weights[-24:]), hour)),
    ]


@dataclass(frozen=True)
class RunTimeModel:
    """A regression of log run time on log distance, mode and hour, with the maximum training distance per mode."""

    intercept: float
    weights: list[float]
    longest_log_m: dict[str, float]

    def predict(self, hops: DataFrame) -> DataFrame:
        """Add ``predicted_s`` to rows with ``distance_m``, ``mode`` and ``hour``.

        The spline is unreliable beyond a mode's maximum training distance, so longer hops are extrapolated
        at constant speed.
        """
        log_m = log1p("distance_m")
        max_log_m = map_from_arrays(
            lit(list(self.longest_log_m)), lit(list(self.longest_log_m.values()))
        )
        capped_hops = hops.withColumn(
            "seen_log_m", least(log_m, max_log_m[col("mode")])
        )
        # A plain sum stays within codegen, whereas Spark ML would build a vector for every hop.
        terms = _weighted_features(self.weights, col("seen_log_m"))
        seconds = expm1(sum(terms, self.intercept) + log_m - col("seen_log_m"))
        clamped_s = least(greatest(seconds, lit(0.0)), lit(float(SERVICE_DAY_LIMIT_S)))
        return capped_hops.select(*hops.columns, clamped_s.alias("predicted_s"))


def fit_run_time_model(examples: DataFrame) -> RunTimeModel | None:
    """Fit the model to the median run time per distance bin, mode and hour; return None if there are no examples.

    Medians are robust to outliers, and the number of groups is bounded regardless of feed size.
    """
    distance_bin = (
        F.round(log1p("distance_m") * BINS_PER_LOG_METRE) / BINS_PER_LOG_METRE
    ).alias("log_m")
    label = log1p(percentile_approx("run_s", 0.5, 100)).alias("label")
    # Spark uses a sort-based aggregation here, which is fastest with the highest-cardinality key first.
    bins = materialize(
        examples.groupBy(distance_bin, "mode", "hour").agg(
            label, count("*").alias("hops")
        )
    )
    longest_log_m = dict(bins.groupBy("mode").max("log_m").collect())
    if not longest_log_m:
        return None
    training = bins.withColumn(
        "features", array_to_vector(array(*_build_features(col("log_m"))))
    )
    model = LinearRegression(weightCol="hops", regParam=1e-4).fit(training)
    return RunTimeModel(
        model.intercept, model.coefficients.toArray().tolist(), longest_log_m
    )


def predict_run_times(examples: DataFrame) -> DataFrame:
    """Train on the routes that are not ``held_out`` and return ``predicted_s`` for every hop."""
    examples = materialize(examples)
    model = fit_run_time_model(examples.where(~col("held_out")))
    predictions = (
        model.predict(examples)
        if model
        else examples.withColumn("predicted_s", lit(0.0))
    )
    return predictions.select(
        "trip_id", "segment_no", "held_out", "run_s", "predicted_s"
    )
