"""End-to-end tests from a small feed to the viewer's output, with hand-computed expected rows."""

from tests.small_feeds import (
    PUBLISHED_TIMETABLES,
    make_aliases,
    make_area,
    at,
    make_feed,
    probes,
    table,
    make_timetable_file,
)
from tests.support import assert_same_rows

STUDY_FEED = make_feed(
    {
        "bus-1": "Hub 08:00, Elsewhere 08:05, Centre 08:25",
        "train-1": "South 07:55, Hub 08:05",
        "train-2": "North 09:00, South 09:30",
    }
) | {
    "area_routes": [{"area_id": 1, "route_id": "bus", "type": "line 1"}],
    "stop_aliases": make_aliases(
        bus=["Hub", "Mill", "Centre"], rail=["North", "Hub", "South"]
    ),
}

# Synthetic upload with a truncated JSON body.
TRUNCATED_UPLOAD = make_timetable_file(2, "bus", {}) | {
    "body": '[{"trip_id": "a", "sto'
}


def path(*stops):
    """Convert (slot, time) pairs to diagram points. The slots are North, Hub, Mill, Centre, Mill, Hub, South."""
    return [
        (slot, (at(time_str) - at("05:00")) / (at("25:45") - at("05:00")) * 14860)
        for slot, time_str in stops
    ]


def test_load_timetables_keeps_malformed_times_and_skips_unreadable_files(run):
    files = [
        make_timetable_file(1, "rail", {"night": "South 23:50, Hub 24:10, North 7:5"}),
        TRUNCATED_UPLOAD,
    ]
    assert_same_rows(
        run("load_timetables", {"timetable_files": files}).select(
            "file_id", "seq", "stop", "time", "time_s"
        ),
        [
            (1, 1, "South", "23:50:00", 85800),
            (1, 2, "Hub", "24:10:00", 87000),
            (1, 3, "North", "7:5:00", None),
        ],
    )


def test_timetable_file_audit_distinguishes_empty_from_unreadable_files(run):
    files = [
        make_timetable_file(1, "bus", {"a": "Hub 08:00, Moon 08:10, Centre 8:5"}),
        TRUNCATED_UPLOAD,
        make_timetable_file(3, "bus", {}),
    ]
    assert_same_rows(
        run("timetable_file_audit", {"timetable_files": files}),
        [
            (1, True, 1, 0, 0, 3, 1, 1, at("08:00"), at("08:10")),
            (2, False, *[None] * 8),
            (3, True, 0, 0, 0, 0, 0, 0, None, None),
        ],
    )


def test_area_axes_space_stops_evenly_and_centre_single_stop(run):
    small_area = make_area(
        bus_axis=["Hub"],
        rail_axis=["North", "Hub"],
        left_stops=["Hub"],
        right_stops=["Hub"],
    )
    assert_same_rows(
        run("area_axes", {"areas": [small_area]}).drop("area_id"),
        [
            ("bus", 0, "Hub", None, "Hub", 250),
            ("rail", 0, "North", None, "North", 0),
            ("rail", 1, "Hub", None, "Hub", 500),
            ("diagram", 0, "Hub|A", "A", "Hub", 0),
            ("diagram", 1, "Centre", None, "Centre", 590),
            ("diagram", 2, "Hub|B", "B", "Hub", 1180),
        ],
    )


def test_locate_stops_returns_null_slot_for_stop_on_other_network(run):
    located_df = run(
        "locate_stops",
        {
            "timetable_files": [
                make_timetable_file(1, "rail", {"up": "South 07:50, Mill 08:00"})
            ]
        },
    )
    assert_same_rows(located_df.select("stop", "slot"), [("South", 2), ("Mill", None)])


def test_running_trips_exclude_start_and_end_times(run):
    running_df = run(
        "running_trips",
        {"timetable_files": PUBLISHED_TIMETABLES, "probes": probes("08:00", "08:10")},
    )
    expected = [(1, "up", "S"), (2, "out", "E"), (2, "back", "W")]
    assert_same_rows(running_df.select("probe_id", "trip_id", "direction"), expected)


def test_trajectory_paths_mirror_buses_and_split_trains(run):
    paths_df = run("trajectory_paths", {"timetable_files": PUBLISHED_TIMETABLES})
    assert_same_rows(
        paths_df.select("trip_id", "side", "points"),
        [
            ("out", "A", path((1, "08:00"), (3, "08:20"))),
            ("out", "B", path((5, "08:00"), (3, "08:20"))),
            ("back", "A", path((3, "08:00"), (2, "08:05"), (2, "08:15"), (1, "08:20"))),
            ("back", "B", path((3, "08:00"), (4, "08:05"), (4, "08:15"), (5, "08:20"))),
            ("up", "A", path((1, "08:10"))),
            ("up", "B", path((6, "07:50"), (5, "08:10"))),
        ],
    )


def test_hovered_trip_returns_paths_even_when_not_running(run):
    tables = {
        "timetable_files": PUBLISHED_TIMETABLES,
        "probes": probes("08:05", "09:00", hover="up"),
    }
    expected_paths = [
        ("A", path((1, "08:10"))),
        ("B", path((6, "07:50"), (5, "08:10"))),
    ]
    assert_same_rows(
        run("fetch_trip_paths", tables).select("side", "points"), expected_paths
    )
    assert_same_rows(
        run("hovered_trip_lookup", tables).select(
            "probe_id", "running", "pos", "direction", "side", "points"
        ),
        [
            (*state, *side_path)
            for state in [(1, True, 1.25, "S"), (2, False, None, None)]
            for side_path in expected_paths
        ],
    )


def test_passing_times_interpolate_only_skipped_stops(run):
    passing_times_df = run("passing_times", {"timetable_files": PUBLISHED_TIMETABLES})
    assert_same_rows(
        passing_times_df.select("trip_id", "slot", "stop", "time_s"),
        [("out", 1, "Mill", at("08:10"))],
    )


def test_direction_audit_flags_trip_starting_mid_axis(run):
    files = [
        make_timetable_file(
            1,
            "bus",
            {"short": "Mill 08:00, Centre 08:10", "full": "Hub 08:00, Centre 08:20"},
        )
    ]
    assert_same_rows(
        run("direction_audit", {"timetable_files": files}),
        [(1, 1, "short", "W", "E", 1, 2)],
    )


def test_station_selects_all_calling_trips_regardless_of_mode(run):
    assert_same_rows(
        run("trips_on_routes", STUDY_FEED).select("area_id", "route_id", "trip_id"),
        [(1, "bus", "bus-1")],
    )
    assert_same_rows(run("station_trips", STUDY_FEED), [(1, "bus-1"), (1, "train-1")])
    expected_calls = [
        (1, "bus-1", "0", "Hub", "08:00:00"),
        (1, "train-1", "1", "Hub", "08:05:00"),
    ]
    assert_same_rows(run("calls_at", STUDY_FEED), expected_calls)
    assert_same_rows(run("fetch_station_calls", STUDY_FEED), expected_calls)


def test_feed_to_positions_interpolates_across_stops_without_alias(run):
    assert_same_rows(
        run("feed_to_positions", STUDY_FEED).select(
            "network", "trip_id", "probe_s", "direction", "pos"
        ),
        [
            ("bus", "bus-1", at("08:10"), "E", 0.8),
            ("bus", "bus-1", at("08:20"), "E", 1.6),
            ("rail", "train-1", at("08:00"), "S", 1.5),
        ],
    )


def test_feed_to_trajectories_includes_bus_at_station_in_rail_network(run):
    assert_same_rows(
        run("feed_to_trajectories", STUDY_FEED).select(
            "network", "trip_id", "side", "points"
        ),
        [
            ("bus", "bus-1", "A", path((1, "08:00"), (3, "08:25"))),
            ("bus", "bus-1", "B", path((5, "08:00"), (3, "08:25"))),
            ("rail", "bus-1", "A", path((1, "08:00"))),
            ("rail", "bus-1", "B", path((5, "08:00"))),
            ("rail", "train-1", "A", path((1, "08:05"))),
            ("rail", "train-1", "B", path((6, "07:55"), (5, "08:05"))),
        ],
    )


def test_edition_comparison_ignores_trip_ids_and_zero_padding(run):
    published_tables = {
        "timetable_files": [
            make_timetable_file(1, "bus", {"old": "Hub 8:00, Centre 08:20"})
        ]
    }
    assert_same_rows(
        run("edition_comparison", STUDY_FEED | published_tables).drop("area_id"),
        [
            ("bus", "Hub", 1, 0, 0),
            ("bus", "Centre", 0, 1, 1),
            ("rail", "Hub", 0, 2, 0),
            ("rail", "South", 0, 1, 0),
        ],
    )


def test_corridor_headways_combine_routes_and_span_hour_boundaries(run):
    trips = {
        "x-1": "Hub 07:50, Centre 08:10",
        "x-2": "Hub 08:20, Centre 08:40",
        "y-1": "Hub 08:21, Centre 08:41",
    }
    routes = {
        "area_routes": [
            {"area_id": 1, "route_id": route, "type": route} for route in "xy"
        ]
    }
    assert_same_rows(
        run("corridor_headways", STUDY_FEED | make_feed(trips) | routes),
        [(1, "E", "Hub", 7, 1, 1, 0, None), (1, "E", "Hub", 8, 2, 2, 1, 1800)],
    )


def test_alias_audit_reports_all_problems_per_alias(run):
    aliases = make_aliases(bus=["Hub", "Hub", "Mill", "Moon"])
    aliases[2]["stop_id"] = "Hub"
    problems_df = run(
        "alias_audit",
        STUDY_FEED | {"stops": table("stop_id", "Hub"), "stop_aliases": aliases},
    )
    assert_same_rows(
        problems_df.select("alias_id", "problem"),
        [
            (1, "repeated"),
            (2, "shadowed"),
            (3, "unknown_stop"),
            (3, "never_served"),
            (3, "off_axis"),
        ],
    )
