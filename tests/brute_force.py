"""Brute-force Python reference implementations for jobs that cannot be expressed in SQL."""

import csv
import itertools
import math
from collections import Counter, defaultdict
from functools import cache
from types import SimpleNamespace

from tests.support import read_rows, run_reference_sql
from tripweave.operators.operator_feeds import FILE_NAMES, RECORD_COLUMNS


def query_records(folder: str, statement: str) -> list[SimpleNamespace]:
    """Run a SQL statement and return its rows with columns as attributes."""
    return [
        SimpleNamespace(**row)
        for row in run_reference_sql(folder, statement).to_pylist()
    ]


@cache
def calls_by_trip(
    folder: str, statement: str = "active_calls"
) -> dict[str, list[SimpleNamespace]]:
    """Group calls by trip ID, ordered by stop sequence."""
    trips = defaultdict(list)
    for call in sorted(query_records(folder, statement), key=lambda call: call.seq):
        trips[call.trip_id].append(call)
    return dict(trips)


def hops(folder: str) -> list[tuple[SimpleNamespace, SimpleNamespace]]:
    """Return every pair of consecutive calls within a trip on the default date."""
    return [
        hop
        for calls in calls_by_trip(folder).values()
        for hop in itertools.pairwise(calls)
    ]


def get_busiest_place(folder: str) -> str:
    counts = Counter(
        call.place for calls in calls_by_trip(folder).values() for call in calls
    )
    return min(counts, key=lambda place: (-counts[place], place))


def relax_until_stable(best: dict, get_candidates) -> dict:
    """Update ``best`` in place with smaller values from the ``get_candidates(best)`` pairs until convergence."""
    while updates := [
        (key, value)
        for key, value in get_candidates(best)
        if key not in best or value < best[key]
    ]:
        for key, value in updates:
            best[key] = min(value, best.get(key, value))
    return best


def earliest_arrivals(folder: str, origins, departure_s: int) -> dict[str, int]:
    forward_hops = [(a, b) for a, b in hops(folder) if a.time_s <= b.time_s]
    return relax_until_stable(
        dict.fromkeys(origins, departure_s),
        lambda best: [
            (b.place, b.time_s)
            for a, b in forward_hops
            if best.get(a.place, math.inf) <= a.time_s
        ],
    )


def connected_components(nodes, edges) -> set[frozenset]:
    symmetric_edges = [*edges, *((b, a) for a, b in edges)]
    labels = relax_until_stable(
        {node: node for node in nodes},
        lambda best: [(b, best[a]) for a, b in symmetric_edges],
    )
    return partition(labels.items())


def partition(member_labels) -> set[frozenset]:
    """Group (member, label) pairs by label and return the sets of members."""
    groups = defaultdict(set)
    for member, label in member_labels:
        groups[label].add(member)
    return set(map(frozenset, groups.values()))


def page_rank(nodes, edges, iterations: int = 20) -> dict:
    out_degree = Counter(a for a, _ in edges)
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(
            score for node, score in scores.items() if not out_degree[node]
        )
        inflow = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for a, b in edges:
            inflow[b] += scores[a] / out_degree[a]
        scores = {node: 0.15 / len(nodes) + 0.85 * inflow[node] for node in nodes}
    return scores


def longest_paths(nodes, edges) -> dict:
    """Return the length of the longest path to each node, or None if the node is reachable from a cycle.

    A walk with as many edges as the graph has nodes must contain a cycle.
    """
    depths, frontier = dict.fromkeys(nodes, 0), set(nodes)
    for length in range(1, len(nodes) + 1):
        frontier = {b for a, b in edges if a in frontier}
        depths.update(dict.fromkeys(frontier, length))
    return {node: None if node in frontier else depth for node, depth in depths.items()}


def max_matching_size(successors: dict) -> int:
    """Compute the size of a maximum bipartite matching using augmenting paths."""
    matching = {}

    def try_augment(node, visited: set) -> bool:
        for candidate in successors[node]:
            if candidate not in visited:
                visited.add(candidate)
                if candidate not in matching or try_augment(
                    matching[candidate], visited
                ):
                    matching[candidate] = node
                    return True
        return False

    return sum(try_augment(node, set()) for node in successors)


def great_circle_distance_m(
    origin: tuple[float, float], destination: tuple[float, float]
) -> float:
    """Compute the great-circle distance in metres from the chord length between two points."""

    def to_unit_vector(lat: float, lon: float) -> tuple[float, float, float]:
        lat, lon = math.radians(lat), math.radians(lon)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * 6371000
        * math.asin(
            min(
                1.0,
                math.dist(to_unit_vector(*origin), to_unit_vector(*destination)) / 2,
            )
        )
    )


def read_feed_records(folder: str) -> list[dict]:
    """Parse the operators' raw feed files with the standard library CSV reader."""
    records = []
    for file in read_rows(folder, "feed_files"):
        text = (
            file["content"]
            .removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")
            .replace("\r\n", "\n")
        )
        lines = (
            list(csv.reader(filter(None, text.split("\n"))))
            if file["file_name"] in FILE_NAMES
            else []
        )
        for record_no, fields in enumerate(lines[1:], start=1):
            fields_by_name = dict(
                reversed(list(itertools.zip_longest(lines[0], fields)))
            )
            metadata = {
                "file_id": file["file_id"],
                "record_no": record_no,
                "feed_id": file["feed_id"],
            }
            values = {
                column: fields_by_name.get(column) or None for column in RECORD_COLUMNS
            }
            records.append({**metadata, "file_name": file["file_name"], **values})
    return records
