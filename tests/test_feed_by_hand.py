"""Tests for feed-wide jobs against hand-computed expected rows."""

from datetime import date, datetime

from tests.small_feeds import at, make_feed, table
from tests.support import assert_same_rows

TODAY = date(2016, 12, 1)
YESTERDAY = date(2016, 11, 30)
LAST_WEEK = date(2016, 11, 24)

TWO_WEEK_FEED = {
    "calendar_dates": table(
        "service_id date exception_type",
        *(
            "weekly 20161124 1",
            "weekly 20161201 1",
            "old 20161124 1",
            "new 20161201 2",
            "new 20161131 1",
        ),
    ),
    "trips": table(
        "trip_id route_id service_id", "kept r weekly", "dropped r old", "added r new"
    ),
}

LINE_FEED = make_feed(
    {
        "r-1": "a 08:00, b 08:25",
        "r-2": "a 08:10, b 08:35",
        "r-3": "a 08:20, b 08:45",
        "r-4": "a 9:00, m 9:05, b 9:10",
    }
) | {"routes": table("route_id agency_id route_type", "r op 3")}

BLOCK_FEED = make_feed(
    {
        "t1": "a 08:00, b 08:30",
        "t2": "b 08:25, a 08:55",
        "t3": "c 08:58, a 09:20",
        "t4": "a 10:00, b 10:30",
    }
)
BLOCK_FEED["trips"] = [trip | {"block_id": "van"} for trip in BLOCK_FEED["trips"]]
BLOCK_FEED["stop_time_updates"] = [
    update | {"update_id": update_id, "issued_at": datetime(2016, 11, 30)}
    for update_id, update in enumerate(
        table(
            "action trip_id stop_sequence stop_id departure_time",
            "upsert t1 1 b 08:40:00",
            "delete absent 0",
        )
    )
]


def test_trip_calendar_includes_removals_and_drops_invalid_dates(run):
    assert_same_rows(
        run("trip_calendar", TWO_WEEK_FEED),
        [
            (LAST_WEEK, "kept", "r"),
            (LAST_WEEK, "dropped", "r"),
            (TODAY, "kept", "r"),
            (TODAY, "added", "r"),
        ],
    )


def test_service_day_diff_requires_baseline_date_in_calendar(run):
    assert_same_rows(run("service_day_diff", TWO_WEEK_FEED), [(TODAY, "r", 1, 1, 1)])


def test_calendar_removal_impact_lists_only_dates_with_removed_trips(run):
    assert_same_rows(
        run("calendar_removal_impact", TWO_WEEK_FEED), [(TODAY, "r", 2, 1, 1)]
    )


def test_calendar_day_departures_include_overnight_calls_from_previous_service_day(run):
    calendar = {
        "calendar_dates": table("service_id date", "daily 20161130", "daily 20161201")
    }
    assert_same_rows(
        run("calendar_day_departures", make_feed({"t": "a 23:50, b 24:10"}) | calendar),
        [
            (YESTERDAY, "t", 1, at("24:10"), "b", "00:10:00"),
            (TODAY, "t", 0, at("23:50"), "a", "23:50:00"),
        ],
    )


def test_departure_boards_merge_platforms_and_sort_after_midnight_last(run):
    tables = make_feed({"night": "p1 24:05, z 24:30", "day": "p2 08:00, y 08:30"})
    assert_same_rows(
        run(
            "departure_boards",
            tables | {"stops": table("stop_id parent_station", "p1 s", "p2 s")},
        ),
        [
            ("s", 1, at("08:00"), "08:00", "day", "p2", "y"),
            ("s", 2, at("24:05"), "00:05", "night", "p1", "z"),
        ],
    )


def test_network_timetable_uses_min_stop_name_and_drops_unnamed_stops(run):
    tables = make_feed({"r-1": "a 08:00, b 08:10", "r-2": "b 09:00"})
    entries = run(
        "network_timetable",
        tables | {"stops": table("stop_id stop_name", "a Beta", "a Alpha", "b")},
    )
    assert_same_rows(entries, [("r", "r-1", [("Alpha", "08:00:00")])])


def test_geo_positions_skip_stops_without_location(run):
    stops = {
        "stops": table("stop_id stop_lat stop_lon", "a 52 4", "x 0.0 0.0", "b 53 5")
    }
    positions = run(
        "geo_positions", make_feed({"t": "a 08:00, x 08:05, b 08:20"}) | stops
    )
    assert_same_rows(positions, [("t", at("08:10"), "a", "b", 52.5, 4.5)])


def test_fill_missing_times_interpolates_only_between_known_times(run):
    assert_same_rows(
        run(
            "fill_missing_times", make_feed({"t": "a ?, b 08:00, c ?, d ?, e 08:01"})
        ).drop("trip_id", "stop_id"),
        [
            (1, None, False),
            (2, 28800, False),
            (3, 28820, True),
            (4, 28840, True),
            (5, 28860, False),
        ],
    )


def test_trip_time_faults_allow_hours_past_midnight_but_flag_wraparound(run):
    trips = {
        "wraps": "a 23:58, b 00:05",
        "bad": "a 08:00, b ?",
        "fine": "a 23:58, b 24:05",
    }
    assert_same_rows(
        run("trip_time_faults", make_feed(trips)),
        [("wraps", 0, 0, 0, 0, 0, 1), ("bad", 0, 0, 0, 1, 0, 0)],
    )


def test_feed_integrity_reports_each_violation_type(run):
    tables = make_feed({"r-1": "a 08:00, b 08:10, lost 08:20"}) | {
        "stops": table("stop_id stop_name", "a A", "a A", "b B", "b Bee", ""),
        "routes": table("route_id", "r", "idle"),
    }
    assert_same_rows(
        run("feed_integrity", tables),
        [
            ("stops.stop_id", "repeated", "a", 2),
            ("stops.stop_id", "conflicting", "b", 2),
            ("stops.stop_id", "null", "", 1),
            ("stop_times.stop_id", "unknown", "lost", 1),
            ("routes.route_id", "unused", "idle", 1),
        ],
    )


def test_duplicate_trips_ignore_route_and_zero_padding(run):
    trips = {"x": "a 08:00, b 08:10", "y": "a 8:00, b 8:10", "z": "a 08:00, b 08:11"}
    assert_same_rows(run("duplicate_trips", make_feed(trips)), [("y", "x", 1)])


def test_run_time_outlier_skews_mean_but_not_median(run):
    tables = make_feed(
        {
            f"t{n}": f"a 08:00, b 08:{minutes:02}"
            for n, minutes in enumerate([5, 5, 5, 6, 20])
        }
    )
    assert_same_rows(
        run("segment_run_times", tables), [("a", "b", 5, 300, 492, 300, 1200, 1200)]
    )
    assert_same_rows(run("run_time_outliers", tables), [("t4", 1, "a", "b", 1200, 300)])


def test_running_trip_counts_exclude_start_and_end_times(run):
    counts = run("running_trip_counts", LINE_FEED).select("label", "running")
    assert_same_rows(counts, [("08:10", 1), ("08:20", 2), ("08:30", 2), ("08:40", 1)])


def test_peak_vehicles_include_trip_start_time(run):
    assert_same_rows(run("peak_vehicles", LINE_FEED), [(TODAY, "op", 3, at("08:20"))])


def test_service_rollup_counts_trip_once_per_service_date(run):
    dates = ["20161130", "20161201"]
    calendar = {
        "calendar_dates": table("service_id date", *(f"daily {day}" for day in dates))
    }
    rollup_groups = [(3, "op", "3"), (2, "op", "all"), (1, "all", "all")]
    daily_rows = [
        (level, day, agency, mode, 4, 9, 5100)
        for day in dates
        for level, agency, mode in rollup_groups
    ]
    assert_same_rows(
        run("service_rollup", LINE_FEED | calendar),
        [*daily_rows, (0, "all", "all", "all", 8, 18, 10200)],
    )


def test_stop_headways_weight_expected_wait_by_gap_length(run):
    assert_same_rows(
        run("stop_headways", LINE_FEED),
        [
            ("r", "a", 4, at("08:00"), at("09:00"), 600, 600, 2400, 900),
            ("r", "m", 1, at("09:05"), at("09:05"), None, None, None, None),
        ],
    )


def test_frequency_runs_end_when_headway_changes(run):
    assert_same_rows(
        run("frequency_runs", LINE_FEED),
        [("r", "a", "b", at("08:00"), at("08:20"), 600, 3)],
    )


def test_stopping_patterns_rank_most_frequent_first(run):
    expected = [
        ("r", 1, ["a", "b"], 3, 0.75, "r-1"),
        ("r", 2, ["a", "m", "b"], 1, 0.25, "r-4"),
    ]
    assert_same_rows(run("stopping_patterns", LINE_FEED), expected)


def test_block_layovers_flag_overlaps_and_location_mismatches(run):
    assert_same_rows(
        run("block_layovers", BLOCK_FEED).drop("block_id"),
        [
            ("t1", "t2", -300, "overlap"),
            ("t2", "t3", 180, "elsewhere"),
            ("t3", "t4", 2400, "ok"),
        ],
    )


def test_knock_on_delays_propagate_until_absorbed_by_layover(run):
    assert_same_rows(
        run("knock_on_delays", BLOCK_FEED).drop("block_id", "start_s"),
        [
            ("t1", 1, 0, None, 0),
            ("t2", 2, 900, "t1", 300),
            ("t3", 3, 720, "t1", 120),
            ("t4", 4, 0, None, 0),
        ],
    )


def test_fetch_trip_times_does_not_apply_updates(run):
    assert_same_rows(
        run("fetch_trip_times", BLOCK_FEED),
        [("t1", [("a", "08:00:00"), ("b", "08:30:00")]), ("absent", [])],
    )
