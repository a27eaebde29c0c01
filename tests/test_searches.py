"""Check search and graph algorithms against brute-force reference implementations."""

import itertools
import random
from collections import defaultdict

import pytest

from tests import brute_force
from tests.brute_force import calls_by_trip, query_records
from tests.support import assert_same_rows
from tripweave.operators import graphs


def expected_isochrones(folder, within_s):
    places_by_area = defaultdict(list)
    for row in query_records(folder, "station_places"):
        places_by_area[row.area_id].append(row.place)
    return [
        (area_id, place, arrive_s - 28800)
        for area_id, places in places_by_area.items()
        for place, arrive_s in brute_force.earliest_arrivals(
            folder, places, 28800
        ).items()
        if arrive_s <= 28800 + within_s
    ]


def get_served_places(folder):
    return {call.place for calls in calls_by_trip(folder).values() for call in calls}


def assert_components(rows, expected):
    assert len(rows) == sum(map(len, expected))
    assert brute_force.partition((node, label) for node, label, _ in rows) == expected
    component_by_node = {
        node: component for component in expected for node in component
    }
    assert all(
        label in component_by_node[node] and size == len(component_by_node[node])
        for node, label, size in rows
    )


def test_connected_components_of_chain_star_and_random_edges(spark):
    rng = random.Random(0)
    nodes = list(range(2000))
    edges = [
        *itertools.pairwise(range(600)),
        *((600, leaf) for leaf in range(601, 1300)),
    ]
    edges += [
        (rng.randrange(1300, 2000), rng.randrange(1300, 2000)) for _ in range(300)
    ]
    components_df = graphs.connected_components(
        spark.createDataFrame([(node,) for node in nodes], "node long"),
        spark.createDataFrame(edges, "src long, dst long"),
    )
    assert_components(
        components_df.select("node", "component", "size").collect(),
        brute_force.connected_components(nodes, edges),
    )


@pytest.mark.job("minimum_fleet")
def test_minimum_fleet_is_a_minimum_path_cover(result, folder):
    spans = {
        span.trip_id: span
        for span in query_records(folder, "placed_spans")
        if span.start_s < span.end_s
    }
    trips_by_route = defaultdict(list)
    for row in query_records(folder, "active_route_trips"):
        if row.trip_id in spans:
            trips_by_route[row.route_id].append(spans[row.trip_id])

    def count_min_vehicles(trips):
        successors = {
            a.trip_id: [
                b.trip_id
                for b in trips
                if b.origin == a.destination and b.start_s >= a.end_s + 300
            ]
            for a in trips
        }
        return len(trips) - brute_force.max_matching_size(successors)

    expected = [
        (route_id, len(trips), count_min_vehicles(trips))
        for route_id, trips in trips_by_route.items()
    ]
    assert_same_rows(result, expected)
