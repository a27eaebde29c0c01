"""Job tests on small feeds with hand-computed expected rows."""

import datetime

from tests.small_feeds import (
    PUBLISHED_TIMETABLES,
    make_aliases,
    at,
    make_feed,
    probes,
    make_timetable_file,
)
from tests.support import assert_same_rows


def test_vehicle_map_points(run):
    points_df = run(
        "vehicle_map_points",
        {"timetable_files": PUBLISHED_TIMETABLES, "probes": probes("08:05")},
    )
    assert_same_rows(
        points_df.select("trip_id", "direction", "clock", "x", "y"),
        [
            ("out", "E", "08:05:00", 125, 256),
            ("back", "W", "08:05:00", 250, 244),
            ("up", "S", "08:05:00", -6, 312.5),
        ],
    )


def test_map_frame_changes_skip_stationary_vehicles(run):
    changes_df = run(
        "map_frame_changes",
        {
            "timetable_files": PUBLISHED_TIMETABLES,
            "probes": probes("08:05", "08:10", "08:10"),
        },
    )
    first_frame = [
        (1, "enter", "out", 0.5),
        (1, "enter", "back", 1.0),
        (1, "enter", "up", 1.25),
    ]
    second_frame = [
        (2, "exit", "out", 0.5),
        (2, "enter", "out", 1.0),
        (2, "exit", "up", 1.25),
    ]
    assert_same_rows(
        changes_df.select("probe_id", "change", "trip_id", "pos"),
        first_frame + second_frame,
    )


def test_trajectory_crossings(run):
    trips = {
        "slow": "Hub 08:00, Centre 08:40",
        "fast": "Hub 08:10, Centre 08:30",
        "back": "Centre 08:30, Hub 08:40",
    }
    crossings_df = run(
        "trajectory_crossings",
        {"timetable_files": [make_timetable_file(1, "bus", trips)]},
    )
    assert_same_rows(
        crossings_df.select("entry_a", "entry_b", "kind", "time_s", "pos"),
        [(1, 2, "overtake", at("08:20"), 1.0), (1, 3, "meet", at("08:32"), 1.6)],
    )


def test_diagram_tiles_split_segments_at_hour_boundaries(run):
    # On the right side, slots run from 0 to 6, with Hub in slot 5 and South in slot 6.
    hub_x, south_x = 1180 * 5 / 6, 1180
    y = [minutes / 1245 * 14860 for minutes in (170, 180, 190)]
    midpoint = ((hub_x + south_x) / 2, y[1])
    assert_same_rows(
        run("diagram_tiles", {"timetable_files": PUBLISHED_TIMETABLES[1:]}).select(
            "tile", "side", "x1", "y1", "x2", "y2"
        ),
        [(2, "B", south_x, y[0], *midpoint), (3, "B", *midpoint, hub_x, y[2])],
    )


HUB_FEED = make_feed(
    {
        "train-1": "North 07:50, Hub 08:00, South 08:10",
        "train-2": "South 08:30, Hub 08:40",
        "bus-1": "Hub/bus 08:02, Centre 08:12",
        "bus-2": "Hub/bus 08:30, Centre 08:45",
        "bus-3": "Centre 07:40, Hub/bus 07:55",
    }
) | {
    "area_routes": [{"area_id": 1, "route_id": "bus", "type": "line 1"}],
    "stop_aliases": make_aliases(
        bus=["Hub/bus", "Centre"], rail=["North", "Hub", "South"]
    ),
}


def test_weekly_calendars(run):
    # Both services run on three of four Mondays and on one Wednesday.
    dates = ["20161205", "20161207", "20161212", "20161226"]
    rows = [
        {"service_id": service_id, "date": date}
        for service_id in "ab"
        for date in dates
    ]
    first, second = run("weekly_calendars", {"calendar_dates": rows}).collect()
    days = [datetime.date(2016, 12, day) for day in (5, 26, 7, 19)]
    assert (
        first[1:]
        == second[1:]
        == (days[0], days[1], "1000000", [days[2]], [days[3]], first.same_as)
    )


def make_stops_along_meridian(**lat_offsets_millideg):
    return [
        {
            "stop_id": stop_id,
            "stop_name": stop_id[:4],
            "stop_lat": str(52 + offset / 1000),
            "stop_lon": "4.0",
        }
        for stop_id, offset in lat_offsets_millideg.items()
    ]


def test_missing_aliases_finds_nearby_stops_with_same_name(run):
    tables = make_feed(
        {
            "bus-1": "Mill 08:00, Mill_west 08:01, Mill_far 08:09",
            "bus-2": "Mill_west 09:00, Shop 09:01",
        }
    ) | {
        "area_routes": HUB_FEED["area_routes"],
        "stop_aliases": make_aliases(bus=["Mill"]),
        "stops": make_stops_along_meridian(Mill=0, Mill_west=1, Mill_far=9, Shop=1),
    }
    result_df = run("missing_aliases", tables).selectExpr(
        "stop_id", "stop", "like_stop_id", "round(distance_m)", "calls"
    )
    assert_same_rows(result_df, [("Mill_west", "Mill", "Mill", 111, 2)])


def test_segment_speeds(run):
    # The stops are 10 km apart. One trip takes 19 minutes and the other takes 1 minute.
    tables = make_feed({"bus-1": "a 08:00, b 08:19", "bus-2": "a 09:00, b 09:01"}) | {
        "stops": make_stops_along_meridian(a=0, b=90),
        "routes": [{"route_id": "bus", "route_type": "3"}],
    }
    speeds_df = run("segment_speeds", tables).selectExpr(
        "route_id", "hops", "round(mean_kmh)", "too_fast"
    )
    assert_same_rows(speeds_df, [("bus", 2, 60, 1)])
