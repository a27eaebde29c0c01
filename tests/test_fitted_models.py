"""Models must keep working in a SparkSession already used by other jobs."""

from pyspark.sql import Observation
from pyspark.sql.functions import array, col, count, lit

from tests.support import assert_same_rows
from tripweave.models import alias_match, route_mode


def test_classifiers_predict_after_session_has_observed_metrics(spark):
    session = spark.newSession()
    session.range(1).observe(Observation(), count("*")).collect()
    df = session.range(40).select(
        col("id").cast("string"), (col("id") % 2).cast("double").alias("kind")
    )
    df = df.withColumn("held_out", lit(False))

    route_cols = {"route_id": col("id"), "route_type": col("kind").cast("string")}
    modes_df = route_mode.predict_route_modes(
        df.withColumns(route_cols | dict.fromkeys(route_mode.FEATURES, col("kind")))
    )
    assert_same_rows(
        modes_df.select("route_type", "predicted_type").distinct(),
        [("0.0", "0.0"), ("1.0", "1.0")],
    )

    pair_cols = dict.fromkeys(
        [*alias_match.ALIAS_LIST_KEYS, "stop_a", "stop_b"], col("id")
    )
    pair_cols |= {"same_stop": col("kind") == 1, "evidence": array("kind")}
    matches_df = alias_match.predict_alias_matches(df.withColumns(pair_cols))
    assert_same_rows(
        matches_df.select("same_stop", "predicted").distinct(),
        [(False, False), (True, True)],
    )
