"""In large feeds, hops are measured once per stop pattern and scored using only the weights for their mode and hour."""

import math
import random

import pytest
from pyspark.sql.functions import array, log1p

from tests.small_feeds import make_feed, table
from tests.support import assert_same_rows, create_session_with_conf, write_tables
from tests.volume import run_with_shuffle_count
from tripweave.models import run_time
from tripweave.operators.calendar import get_distinct_trips
from tripweave.operators.calls import Calls
from tripweave.operators.run_times import measure_hops
from tripweave.sources.tables import open_tables


@pytest.fixture(scope="module")
def unbroadcast(spark):
    return create_session_with_conf(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )


def test_hop_examples_avoid_shuffling_individual_calls(unbroadcast, tmp_path):
    trips = {
        f"bus-{trip_no}": ", ".join(f"s{n} 08:{n:02}" for n in range(30))
        for trip_no in range(100)
    }
    stops = table(
        "stop_id stop_lat stop_lon", *(f"s{n} 52.{10 + n} 5.0" for n in range(30))
    )
    tables = open_tables(
        unbroadcast, write_tables(tmp_path, make_feed(trips) | {"stops": stops})
    )
    inputs = Calls.of(tables.stop_times), tables.trips, tables.stops, tables.routes
    examples, shuffled_rows = run_with_shuffle_count(
        lambda: run_time.build_hop_examples(*inputs)
    )
    assert examples["distance_m"].to_pylist() == pytest.approx([1111.949] * 2900)
    assert shuffled_rows < 1500


def test_per_trip_and_per_call_plans_return_same_hops(spark, unbroadcast, odd_folder):
    def compute_hops(session):
        tables = open_tables(session, odd_folder)
        return measure_hops(
            Calls.of(tables.stop_times),
            tables.stops,
            get_distinct_trips(tables.trips, "route_id"),
        )

    per_trip_df = compute_hops(unbroadcast)
    per_call_df = compute_hops(spark)
    assert per_trip_df.dtypes == per_call_df.dtypes and not per_call_df.isEmpty()
    assert_same_rows(per_trip_df, per_call_df)


def test_prediction_matches_dot_product_of_weights_and_training_features(spark):
    modes = (*run_time.MODES, run_time.OTHER_MODE)
    rows = [
        (distance_m, mode, hour)
        for distance_m in (90.0, 30_000.0)
        for mode in modes
        for hour in range(24)
    ]
    hops_df = spark.createDataFrame(rows, "distance_m double, mode string, hour int")
    features = run_time._build_features(log1p("distance_m"))
    rng = random.Random(0)
    model = run_time.RunTimeModel(
        1.0, [rng.uniform(0, 0.1) for _ in features], dict.fromkeys(modes, 20.0)
    )
    for hop in model.predict(
        hops_df.withColumn("features", array(*features))
    ).collect():
        assert hop.predicted_s == pytest.approx(
            math.expm1(1 + math.sumprod(model.weights, hop.features))
        )
