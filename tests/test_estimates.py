"""Sketches stay within their error bounds, and models beat their baselines on held-out rows."""

import bisect
import itertools
import zlib
from collections import defaultdict

import numpy as np
import pytest

from tests.brute_force import calls_by_trip, query_records
from tests.support import (
    assert_same_rows,
    to_named_rows,
    read_rows,
    run_sql,
    get_shared_tables_dir,
    write_tables,
)
from tripweave.models import alias_match, route_mode, run_time
from tripweave.operators.calls import Calls
from tripweave.plans import learning
from tripweave.sources.tables import open_tables


def held_out(identifier):
    return zlib.crc32(identifier.encode()) % 5 == 0


def assert_direct_reach_estimates(rows, tables_dir):
    reachable_stops = defaultdict(set)
    for calls in calls_by_trip(tables_dir, "trip_calls").values():
        downstream_stops = set()
        for call in reversed(calls):
            reachable_stops[call.stop_id] |= downstream_stops - {call.stop_id}
            downstream_stops.add(call.stop_id)
    exact_counts = {
        stop_id: len(destinations)
        for stop_id, destinations in reachable_stops.items()
        if destinations
    }
    assert dict(rows) == pytest.approx(exact_counts, rel=0.04, abs=1)


@pytest.mark.job("approx_headway_quantiles")
def test_headway_quantiles(result, folder):
    times_by_route_stop = defaultdict(set)
    headways_by_hour = defaultdict(list)
    for row in query_records(folder, "active_route_trips"):
        for call in calls_by_trip(folder).get(row.trip_id, []):
            times_by_route_stop[row.route_id, call.stop_id].add(call.time_s)
    for times in times_by_route_stop.values():
        for prev_s, next_s in itertools.pairwise(sorted(times)):
            bisect.insort(headways_by_hour[next_s // 3600], next_s - prev_s)

    rows = to_named_rows(result)
    assert {row.hour: row.gaps for row in rows} == {
        hour: len(values) for hour, values in headways_by_hour.items()
    }
    for hour, count, *estimates in rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = [
                rank
                for rank, headway in enumerate(headways_by_hour[hour], start=1)
                if headway == estimate
            ]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.001 * count + 1
            )


def test_run_time_model_halves_baseline_mae_on_held_out_routes(spark):
    predictions = learning.run_time_model(
        spark, get_shared_tables_dir("sf0.01")
    ).toPandas()
    holdout = predictions[predictions.held_out]
    baseline_mae = (
        (holdout.run_s - predictions.run_s[~predictions.held_out].median()).abs().mean()
    )
    assert (holdout.run_s - holdout.predicted_s).abs().mean() <= baseline_mae / 2


def test_run_time_model_scores_every_valid_hop(spark, odd_folder):
    located_stop_ids = {
        row.stop_id for row in query_records(odd_folder, "stop_locations")
    }
    trip_routes = run_sql(
        odd_folder,
        "SELECT trip_id, min(route_id) FROM trips WHERE route_id IS NOT NULL GROUP BY 1",
    )
    trip_routes = dict(zip(*trip_routes.to_pydict().values()))
    expected = [
        (
            hop.trip_id,
            hop.segment_no,
            held_out(trip_routes[hop.trip_id]),
            hop.to_s - hop.from_s,
        )
        for hop in query_records(odd_folder, "trip_segments")
        if hop.trip_id in trip_routes
        and hop.from_s <= hop.to_s
        and {hop.from_stop, hop.to_stop} <= located_stop_ids
    ]
    rows = learning.run_time_model(spark, odd_folder).collect()
    assert_same_rows([row[:4] for row in rows], expected)
    assert all(0 <= row.predicted_s < np.inf for row in rows)


def test_run_time_model_extrapolates_at_constant_speed(spark):
    schema = "distance_m double, mode string, hour int, run_s int"
    train_df = spark.createDataFrame(
        [(float(m), "0", 8, m * m // 1000) for m in range(100, 1001, 50)], schema
    )
    long_hop_df = spark.createDataFrame([(50_000.0, "0", 8, None)], schema)
    assert run_time.fit_run_time_model(train_df).predict(
        long_hop_df
    ).first().predicted_s == pytest.approx(50_000, rel=0.05)


def test_route_mode_model_halves_baseline_errors_on_held_out_routes(spark):
    predictions = (
        learning.route_mode_model(spark, get_shared_tables_dir("sf0.01"))
        .toPandas()
        .dropna(subset="route_type")
    )
    holdout = predictions[predictions.held_out]
    majority_class = predictions.route_type[~predictions.held_out].mode()[0]
    assert (holdout.predicted_type != holdout.route_type).sum() <= (
        holdout.route_type != majority_class
    ).sum() / 2


def test_route_mode_model_scores_every_route_with_stop_times(spark, odd_folder):
    expected = run_sql(
        odd_folder,
        """SELECT route_id, min(route_type) FROM trips JOIN stop_times USING (trip_id) LEFT JOIN routes USING (route_id)
           WHERE route_id IS NOT NULL GROUP BY route_id""",
    )
    rows = learning.route_mode_model(spark, odd_folder).collect()
    assert_same_rows([row[:2] for row in rows], expected)
    assert all(row.held_out == held_out(row.route_id) for row in rows)
    assert {row.predicted_type for row in rows} <= {
        row.route_type for row in rows if not row.held_out
    } - {None}


def test_route_mode_model_scores_route_without_valid_times(spark, tmp_path):
    tables = {
        "routes": [{"route_id": "r", "route_type": "3"}],
        "trips": [{"trip_id": "t", "route_id": "r"}],
        "stop_times": [{"trip_id": "t"}],
    }
    assert_same_rows(
        learning.route_mode_model(spark, write_tables(tmp_path, tables)),
        [("r", "3", False, "3")],
    )


def test_alias_match_model_meets_f1_threshold_on_held_out_pairs(spark):
    holdout = (
        learning.alias_match_model(spark, get_shared_tables_dir("sf0.01"))
        .where("held_out")
        .toPandas()
    )
    true_positives = (holdout.predicted & holdout.same_stop).sum()
    assert (
        2 * true_positives / (holdout.predicted.sum() + holdout.same_stop.sum()) >= 0.9
    )


def test_alias_pairs_are_complete_with_small_tiles(spark, odd_folder):
    located_stop_ids = {
        row.stop_id for row in query_records(odd_folder, "stop_locations")
    }
    aliases = [
        alias
        for alias in query_records(odd_folder, "first_aliases")
        if alias.stop_id in located_stop_ids
    ]
    expected = [
        (
            a.area_id,
            a.network,
            a.stop_id,
            b.stop_id,
            a.stop == b.stop,
            held_out(a.stop_id),
        )
        for a, b in itertools.permutations(aliases, 2)
        if (a.area_id, a.network) == (b.area_id, b.network) and a.stop_id < b.stop_id
    ]
    tables = open_tables(spark, odd_folder)
    examples_df = alias_match.build_pair_examples(
        tables.stop_aliases, tables.stops, stops_per_tile=3
    )
    rows = alias_match.predict_alias_matches(examples_df).collect()
    assert_same_rows([row[:6] for row in rows], expected)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )


def hop_examples(tables):
    return run_time.build_hop_examples(
        Calls.of(tables.stop_times), tables.trips, tables.stops, tables.routes
    )


def route_examples(tables):
    return route_mode.build_route_examples(
        tables.stop_times, tables.trips, tables.stops, tables.routes
    )


def pair_examples(tables):
    return alias_match.build_pair_examples(tables.stop_aliases, tables.stops)


@pytest.mark.parametrize(
    ("examples_of", "predict", "label", "false_label"),
    [
        (hop_examples, run_time.predict_run_times, "run_s", "9999"),
        (route_examples, route_mode.predict_route_modes, "route_type", "'7'"),
        (
            pair_examples,
            alias_match.predict_alias_matches,
            "same_stop",
            "NOT same_stop",
        ),
    ],
    ids=["run_time", "route_mode", "alias_match"],
)
def test_held_out_labels_do_not_leak_into_training(
    spark, examples_of, predict, label, false_label
):
    examples_df = examples_of(open_tables(spark, get_shared_tables_dir("sf0.001")))
    examples_df = spark.createDataFrame(
        examples_df.collect(), examples_df.schema
    ).coalesce(1)
    assert not examples_df.where("held_out").isEmpty()
    mislabelled_df = examples_df.selectExpr(
        f"* EXCEPT ({label})", f"if(held_out, {false_label}, {label}) AS {label}"
    )
    assert_same_rows(
        predict(mislabelled_df).drop(label), predict(examples_df).drop(label)
    )


@pytest.mark.parametrize("scale", ["sf0.01", None], ids=["shared", "odd"])
def test_stop_profile_clusters(spark, odd_folder, scale):
    tables_dir = get_shared_tables_dir(scale) if scale else odd_folder
    hourly_counts = defaultdict(lambda: [0] * 24)
    for call in itertools.chain(*calls_by_trip(tables_dir).values()):
        hourly_counts[call.stop_id][call.time_s // 3600 % 24] += 1
    rows = learning.stop_profile_clusters(spark, tables_dir).collect()
    expected = [
        (stop_id, sum(counts), [count / sum(counts) for count in counts])
        for stop_id, counts in hourly_counts.items()
    ]
    assert_same_rows([row[:3] for row in rows], expected)

    profiles = np.array([row.profile for row in rows])
    cluster_ids, assignments = np.unique(
        [row.cluster for row in rows], return_inverse=True
    )
    centroids = np.array(
        [
            profiles[assignments == cluster].mean(axis=0)
            for cluster in range(len(cluster_ids))
        ]
    )
    sq_distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(rows)), assignments]
    assert set(cluster_ids) <= set(range(8))
    assert (assigned_sq_distances <= sq_distances.min(axis=1) + 1e-12).mean() >= 0.98
    assert (
        assigned_sq_distances.sum()
        <= 0.8 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    )


def test_fewer_profiles_than_clusters(spark, odd_folder, tmp_path):
    tables = {name: read_rows(odd_folder, name) for name in ("trips", "calendar_dates")}
    tables["stop_times"] = [
        row for row in read_rows(odd_folder, "stop_times") if row["stop_id"] == "3"
    ]
    rows = learning.stop_profile_clusters(
        spark, write_tables(tmp_path, tables)
    ).collect()
    assert [row.cluster for row in rows] == [0]
