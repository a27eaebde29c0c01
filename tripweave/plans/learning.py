"""Jobs that train a model and apply it."""

from pyspark.sql import DataFrame, SparkSession

from tripweave.models import alias_match, route_mode, run_time, stop_profiles
from tripweave.operators.calls import Calls
from tripweave.plans.steps import DEFAULT_DATE, get_active_calls
from tripweave.sources.tables import open_tables


def run_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict run times from distance, mode and hour, holding out 20% of routes as a test set."""
    tables = open_tables(spark, data_dir)
    examples = run_time.build_hop_examples(
        Calls.of(tables.stop_times), tables.trips, tables.stops, tables.routes
    )
    return run_time.predict_run_times(examples)


def route_mode_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict route types from schedules to impute and validate them, holding out 20% of routes."""
    tables = open_tables(spark, data_dir)
    examples = route_mode.build_route_examples(
        tables.stop_times, tables.trips, tables.stops, tables.routes
    )
    return route_mode.predict_route_modes(examples)


def alias_match_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict whether two stop ids refer to the same stop, using aliases as labels and holding out 20% of pairs."""
    tables = open_tables(spark, data_dir)
    return alias_match.predict_alias_matches(
        alias_match.build_pair_examples(tables.stop_aliases, tables.stops)
    )


def stop_profile_clusters(
    spark: SparkSession, data_dir: str, date: str = DEFAULT_DATE, clusters: int = 8
) -> DataFrame:
    """Cluster stops by the distribution of their service over the day."""
    profiles = stop_profiles.build_stop_profiles(
        get_active_calls(open_tables(spark, data_dir), date)
    )
    return stop_profiles.cluster_profiles(profiles, clusters)
