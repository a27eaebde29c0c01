"""With broadcast joins disabled, jobs still shuffle each stop time only a few times."""

from itertools import zip_longest

import pytest

from tests.small_feeds import make_aliases, make_area, at, make_feed, table
from tests.support import (
    assert_matches_reference_sql,
    assert_same_rows,
    create_session_with_conf,
    write_tables,
)
from tests.volume import run_with_shuffle_count
from tripweave.operators import feed_checks, timetables
from tripweave.operators.calls import Calls
from tripweave.plans import catalog
from tripweave.plans.steps import DEFAULT_DATE, get_active_calls
from tripweave.sources.feed_csv import write_feed_table
from tripweave.sources.tables import open_tables

# Synthetic network with one bus line and one rail line, each running all morning.
STOPS_BY_LINE = {
    "bus": [
        "Depot",
        "Farm",
        "School",
        "Park",
        "Hub",
        "Mill",
        "Bridge",
        "Market",
        "Church",
        "Centre",
    ],
    "rail": [
        "Coast",
        "Moor",
        "Lake",
        "North",
        "Hub",
        "South",
        "Vale",
        "Ford",
        "Heath",
        "Port",
    ],
}
NUM_TRIPS = 200
NUM_STOP_TIMES = NUM_TRIPS * sum(map(len, STOPS_BY_LINE.values()))


def make_trip_spec(start_minute, stops):
    return ", ".join(
        f"{stop} {(start_minute + 2 * n) // 60:02}:{(start_minute + 2 * n) % 60:02}"
        for n, stop in enumerate(stops)
    )


@pytest.fixture(scope="module")
def town(tmp_path_factory):
    trips = {
        f"{line}-{trip_no}": make_trip_spec(420 + 2 * trip_no, stops)
        for line, stops in STOPS_BY_LINE.items()
        for trip_no in range(NUM_TRIPS)
    }
    stop_names = sorted({stop for stops in STOPS_BY_LINE.values() for stop in stops})
    stops = (
        f"{name} {name} 52.{10 + n} 5.0 {name}-station"
        for n, name in enumerate(stop_names)
    )
    tables = {
        "stops": table("stop_id stop_name stop_lat stop_lon parent_station", *stops),
        "routes": table("route_id route_type route_short_name", "bus 3 1", "rail 2 R"),
        "areas": [make_area()],
        "area_routes": [{"area_id": 1, "route_id": "bus", "type": "1"}],
        "stop_aliases": make_aliases(**STOPS_BY_LINE),
    }
    return write_tables(tmp_path_factory.mktemp("town"), make_feed(trips) | tables)


@pytest.fixture(scope="module")
def unbroadcast(spark):
    return create_session_with_conf(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )


@pytest.fixture
def shuffles_per_call(unbroadcast, town):
    """Return a function that runs a job, checks it against any reference SQL and returns shuffled rows per stop time."""

    def measure_shuffle_ratio(job_name):
        result, shuffled_rows = run_with_shuffle_count(
            lambda: catalog.discover_jobs()[job_name](unbroadcast, town)
        )
        assert result.num_rows > 0
        if catalog.has_statement(job_name):
            assert_matches_reference_sql(result, town, job_name)
        return shuffled_rows / NUM_STOP_TIMES

    return measure_shuffle_ratio


def test_moves_between_places_shuffle_calls_once(unbroadcast, town):
    tables = open_tables(unbroadcast, town)
    moves, shuffled_rows = run_with_shuffle_count(
        lambda: get_active_calls(tables, DEFAULT_DATE).moves(tables.stops)
    )
    places_by_line = [
        [f"{stop}-station" for stop in stops] for stops in STOPS_BY_LINE.values()
    ]
    pairs = [pair for line in places_by_line for pair in zip_longest(line, line[1:])]
    assert_same_rows(
        moves,
        [
            (place, next_place, NUM_TRIPS, next_place and 120)
            for place, next_place in pairs
        ],
    )
    assert shuffled_rows < 1.5 * NUM_STOP_TIMES


def test_extraction_losses_avoids_shuffle_by_stop(shuffles_per_call):
    assert shuffles_per_call("extraction_losses") < 3


def test_no_aliases_are_dropped_when_area_exceeds_map_limit(
    unbroadcast, town, monkeypatch
):
    monkeypatch.setattr(timetables, "MAX_MAPPED_ALIASES", 3)
    assert_matches_reference_sql(
        catalog.discover_jobs()["extraction_losses"](unbroadcast, town),
        town,
        "extraction_losses",
    )


def test_compressed_feed_extraction_avoids_shuffle_by_stop(unbroadcast, town, tmp_path):
    for name in ("stop_times", "trips", "calendar_dates"):
        write_feed_table(
            getattr(open_tables(unbroadcast, town), name),
            str(tmp_path),
            name,
            compressed=True,
        )
    extract_job = catalog.discover_jobs()["extract_timetables"]
    counts, shuffled_rows = run_with_shuffle_count(
        lambda: extract_job(unbroadcast, str(tmp_path), areas_dir=town)
    )
    # Buses also stop at the station, so each bus trip adds a single-stop entry to the station timetable.
    assert_same_rows(
        counts,
        [
            (1, "bus", "bus", NUM_TRIPS, NUM_STOP_TIMES // 2),
            (1, "rail", "station", 2 * NUM_TRIPS, NUM_STOP_TIMES // 2 + NUM_TRIPS),
        ],
    )
    assert shuffled_rows < 3 * NUM_STOP_TIMES


def test_validation_bounds_partition_size(unbroadcast, town, monkeypatch):
    monkeypatch.setattr(feed_checks, "CALLS_PER_TASK", 100)
    tables = open_tables(unbroadcast, town)
    validated_df = feed_checks.validate_stop_times(
        tables.stop_times, tables.trips, tables.stops
    )
    partition_sizes = validated_df.rdd.glom().map(len).collect()
    assert sum(partition_sizes) == NUM_STOP_TIMES and max(partition_sizes) < 300


def test_backfill_avoids_shuffle_by_stop(shuffles_per_call):
    assert shuffles_per_call("backfill_route_timetables") < 2.3


def test_stop_names_are_looked_up_once_per_stop_pattern(shuffles_per_call):
    assert shuffles_per_call("network_timetable") < 2


def test_low_volume_departure_boards_skip_per_minute_ranking(shuffles_per_call):
    assert shuffles_per_call("departure_boards") < 4


def test_locations_are_looked_up_once_per_stop_pattern(shuffles_per_call):
    assert shuffles_per_call("geo_positions") < 2


def test_time_range_filter_keeps_all_calls_of_overlapping_trips(unbroadcast, tmp_path):
    trips = {
        "early": "a 07:00, b 08:00",
        "edges": "a 07:00, b 08:00, c 09:00, d 10:00",
        "back": "a 08:10, b 11:00, c 08:20",
        "late": "a 09:00, b 09:01",
        "unlisted": "a 08:10, b 08:20",
    }
    tables = open_tables(unbroadcast, write_tables(tmp_path, make_feed(trips)))
    calls = Calls.of(tables.stop_times).during(
        tables.trips.where("trip_id != 'unlisted'"), at("08:00"), at("09:00")
    )
    assert_same_rows(calls.rows.groupBy("trip_id").count(), [("edges", 4), ("back", 3)])
