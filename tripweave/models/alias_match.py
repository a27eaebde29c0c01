"""Predict whether two stop ids refer to the same stop, using manually curated aliases as labels."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    greatest,
    length,
    levenshtein,
    lit,
    log1p,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tripweave.functions.geometry import distance_m
from tripweave.models.fitted import strip_training_summary
from tripweave.models.holdout import is_held_out
from tripweave.operators.stops import stop_locations, get_stop_match_keys
from tripweave.operators.timetables import deduplicate_aliases
from tripweave.scaling.joins import lookup_join, add_column_suffix
from tripweave.scaling.scratch import materialize

ALIAS_LIST_KEYS = ("area_id", "network")
STOPS_PER_TILE = 500


def _pair_stops_within_lists(
    aliased_stops: DataFrame, stops_per_tile: int
) -> DataFrame:
    """Return all stop pairs per alias list. Long lists are hashed into tiles, with one join key per tile pair."""
    tile_counts = aliased_stops.groupBy(*ALIAS_LIST_KEYS).agg(
        ceil(count("*") / stops_per_tile).alias("tiles")
    )
    tiled_df = (
        lookup_join(aliased_stops, tile_counts, ALIAS_LIST_KEYS, spread_by=["stop_id"])
        .withColumn("own", pmod(xxhash64("stop_id"), "tiles"))
        .withColumn("other", explode(sequence(lit(0), col("tiles") - 1)))
    )
    join_keys = [*ALIAS_LIST_KEYS, "meeting"]
    left = add_column_suffix(
        tiled_df.withColumn("meeting", array("own", "other")), "_a", keep=join_keys
    )
    right = add_column_suffix(
        tiled_df.withColumn("meeting", array("other", "own")), "_b", keep=join_keys
    )
    return (
        left.hint("merge")
        .join(right, join_keys)
        .where(col("stop_id_a") < col("stop_id_b"))
    )


def build_pair_examples(
    stop_aliases: DataFrame, stops: DataFrame, stops_per_tile: int = STOPS_PER_TILE
) -> DataFrame:
    """Pair all stop ids with a location per area and network, with a ``same_stop`` label and ``evidence`` features."""
    aliased_stops = lookup_join(
        deduplicate_aliases(stop_aliases), stop_locations(stops), ["stop_id"]
    )
    aliased_stops = lookup_join(
        aliased_stops, get_stop_match_keys(stops), ["stop_id"], "left"
    ).fillna({"key": ""})

    max_key_length = greatest(length("key_a"), length("key_b"))
    both_named = (col("key_a") != "") & (col("key_b") != "")
    features = array(
        log1p(distance_m("location_a", "location_b") / 100),
        when(both_named, levenshtein("key_a", "key_b") / max_key_length).otherwise(0.0),
        (both_named & (col("key_a") == col("key_b"))).cast("double"),
        both_named.cast("double"),
    )
    return _pair_stops_within_lists(materialize(aliased_stops), stops_per_tile).select(
        *ALIAS_LIST_KEYS,
        col("stop_id_a").alias("stop_a"),
        col("stop_id_b").alias("stop_b"),
        (col("stop_a") == col("stop_b")).alias("same_stop"),
        is_held_out("stop_id_a").alias("held_out"),
        features.alias("evidence"),
    )


def _add_features_and_label(examples: DataFrame) -> DataFrame:
    features = array_to_vector(col("evidence"))
    label = col("same_stop").cast("double")
    return examples.withColumns({"features": features, "label": label})


def fit_alias_match_model(examples: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression that predicts ``same_stop`` from distance and similarity of the feed's stop names."""
    estimator = LogisticRegression(
        maxIter=25, regParam=1e-4, tol=1e-4, family="binomial"
    )
    return strip_training_summary(
        examples.sparkSession, estimator.fit(_add_features_and_label(examples))
    )


def predict_alias_matches(examples: DataFrame) -> DataFrame:
    """Train on pairs that are not ``held_out``, then assign every pair a ``score`` between 0 and 1."""
    examples = materialize(examples)
    train_df = examples.where(~col("held_out"))
    if train_df.isEmpty():
        scored_df = examples.withColumn("score", lit(0.0))
    else:
        scored_df = fit_alias_match_model(train_df).transform(
            _add_features_and_label(examples)
        )
        scored_df = scored_df.withColumn(
            "score", vector_to_array(col("probability"))[1]
        )
    predicted = (col("score") >= 0.5).alias("predicted")
    return scored_df.select(
        *ALIAS_LIST_KEYS,
        "stop_a",
        "stop_b",
        "same_stop",
        "held_out",
        "score",
        predicted,
    )
