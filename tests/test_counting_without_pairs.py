"""Test operators that avoid enumerating all pairs against brute-force results on dense random groups."""

import itertools
import random

import pytest

from tests.support import assert_same_rows
from tripweave.operators.overtaking import find_overtaken_hops
from tripweave.operators.similarity import find_similar_routes


def test_overtaken_hops_match_brute_force_with_many_hops_per_trip(spark):
    rng = random.Random(0)
    hops = []
    for segment_no in range(900):
        stop, num_trips, time_range_s = rng.choice(
            [("a", 2, 12), ("b", 3, 400), ("c", 50, 170_000), ("d", 1, 50)]
        )
        from_s, run_s = 8180 + rng.randrange(time_range_s), rng.randrange(
            -1, time_range_s
        )
        hops.append(
            (
                f"t{rng.randrange(num_trips)}",
                segment_no,
                stop,
                "z",
                from_s,
                from_s + run_s,
                run_s,
            )
        )

    expected = []
    valid_hops = [hop for hop in hops if hop[6] >= 0]
    for trip_id, segment_no, stop, to_stop, from_s, to_s, _ in valid_hops:
        overtaking_arrivals = [
            hop[5]
            for hop in valid_hops
            if hop[0] != trip_id
            and hop[2] == stop
            and from_s < hop[4]
            and hop[5] < to_s
        ]
        if overtaking_arrivals:
            expected.append(
                (
                    trip_id,
                    segment_no,
                    stop,
                    to_stop,
                    from_s,
                    to_s,
                    len(overtaking_arrivals),
                    to_s - min(overtaking_arrivals),
                )
            )

    schema = "trip_id string, segment_no int, from_stop string, to_stop string, from_s int, to_s int, run_s int"
    assert_same_rows(find_overtaken_hops(spark.createDataFrame(hops, schema)), expected)


@pytest.mark.parametrize("threshold", [1 / 3, 0.5, 0.7, 1.0])
def test_similar_routes_match_brute_force_when_all_share_a_hub(spark, threshold):
    rng = random.Random(0)
    places_by_route = {
        f"r{i}": {"hub", *rng.choices("abcdefghijkl", k=rng.randrange(14))}
        for i in range(150)
    }
    jaccard_pairs = [
        (
            a,
            b,
            len(places_by_route[a] & places_by_route[b]),
            len(places_by_route[a] & places_by_route[b])
            / len(places_by_route[a] | places_by_route[b]),
        )
        for a, b in itertools.combinations(sorted(places_by_route), 2)
    ]
    route_places = [
        (route_id, place)
        for route_id, places in places_by_route.items()
        for place in places
    ]
    actual_df = find_similar_routes(
        spark.createDataFrame(route_places, "route_id string, place string"), threshold
    )
    assert_same_rows(
        actual_df, [pair for pair in jaccard_pairs if pair[-1] >= threshold]
    )
