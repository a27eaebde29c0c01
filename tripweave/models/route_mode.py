"""Classify routes as train, tram, bus or ferry using only schedule features."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, percentile_approx, when

from tripweave.models.fitted import strip_training_summary
from tripweave.models.holdout import is_held_out
from tripweave.operators.calendar import get_distinct_trips
from tripweave.operators.calls import Calls
from tripweave.operators.routes import route_details
from tripweave.operators.run_times import measure_hops
from tripweave.scaling.scratch import materialize

FEATURES = (
    "typical_m",
    "typical_s",
    "typical_speed",
    "shortest_m",
    "longest_m",
    "on_the_minute",
    "hops_per_trip",
    "trips",
    "service_span_s",
)

# Sentinel for features that cannot be computed due to invalid times or locations; real values are non-negative.
MISSING_FEATURE_VALUE = -1.0


def build_route_examples(
    stop_times: DataFrame, trips: DataFrame, stops: DataFrame, routes: DataFrame
) -> DataFrame:
    """Return one row per route that has stop times, with its ``route_type``, ``held_out`` flag and ``FEATURES``."""
    route_trips = get_distinct_trips(trips, "route_id")
    calls = Calls.of(stop_times)
    hops = measure_hops(calls, stops, route_trips).withColumn(
        "run_s", when(col("run_s") > 0, col("run_s"))
    )
    trip_count = count_if(col("segment_no") == 1)
    agg_exprs = (
        percentile_approx("distance_m", 0.5, 100),
        percentile_approx("run_s", 0.5, 100),
        percentile_approx(col("distance_m") / col("run_s"), 0.5, 100),
        F.min("distance_m"),
        F.max("distance_m"),
        count_if(col("from_s") % 60 == 0) / count("*"),
        count("*") / trip_count,
        trip_count,
        F.max("from_s") - F.min("from_s"),
    )
    feature_cols = [
        expr.cast("double").alias(name)
        for name, expr in zip(FEATURES, agg_exprs, strict=True)
    ]
    route_features = hops.groupBy("route_id").agg(*feature_cols)
    scheduled_routes = (
        route_trips.join(get_distinct_trips(stop_times), "trip_id", "left_semi")
        .select("route_id")
        .distinct()
    )
    return (
        scheduled_routes.join(route_features, "route_id", "left")
        .join(
            route_details(routes).select("route_id", "route_type"), "route_id", "left"
        )
        .fillna(MISSING_FEATURE_VALUE, list(FEATURES))
        .withColumn("held_out", is_held_out("route_id"))
    )


def fit_route_mode_model(examples: DataFrame) -> PipelineModel:
    """Fit a random forest pipeline that adds ``predicted_type`` based on the ``FEATURES`` columns."""
    label_indexer = StringIndexer(inputCol="route_type", outputCol="label").fit(
        examples
    )
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        RandomForestClassifier(
            numTrees=40, maxDepth=8, maxBins=64, featureSubsetStrategy="0.6", seed=0
        ),
        IndexToString(
            inputCol="prediction",
            outputCol="predicted_type",
            labels=label_indexer.labels,
        ),
    ]
    return strip_training_summary(
        examples.sparkSession,
        Pipeline(stages=stages).fit(label_indexer.transform(examples)),
    )


def predict_route_modes(examples: DataFrame) -> DataFrame:
    """Train on labelled routes that are not ``held_out``, then assign every route a ``predicted_type``."""
    examples = materialize(examples)
    train_df = examples.where(col("route_type").isNotNull() & ~col("held_out"))
    if train_df.isEmpty():
        scored_df = examples.withColumn("predicted_type", lit(None).cast("string"))
    else:
        scored_df = fit_route_mode_model(train_df).transform(examples)
    return scored_df.select("route_id", "route_type", "held_out", "predicted_type")
