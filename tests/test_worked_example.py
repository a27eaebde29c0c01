"""End-to-end tests from a CSV feed to the map and diagram, using seven synthetic trips and hand-computed results."""

import json

import pytest
from pyspark.sql.functions import col, lit

from tests.support import assert_same_rows
from tripweave import cli
from tripweave.operators import axes, positions, timetables, trajectories
from tripweave.plans import extraction, tracing
from tripweave.plans.steps import get_area_entries
from tripweave.sources.tables import open_tables
from tripweave.sources.timetable_json import read_timetable
from tripweave.sources.versions import get_current_version

FEED_CSVS = {
    "calendar_dates": "service_id,date,exception_type wk,20161201,1 wk,20161201,1 rm,20161201,2 sa,20161203,1",
    "trips": "route_id,service_id,trip_id r1,wk,t1 r1,wk,t2 r1,sa,t3 r1,wk,t4 r2,rm,t5 rr,wk,t6 rr,wk,t7",
    "stop_times": """trip_id,stop_sequence,stop_id,departure_time
        t1,10,c1,08:10:00 t1,1,h1,08:00:00 t1,2,a1,08:04:00 t1,3,zz,08:06:00
        t2,1,c1,23:58:00 t2,2,a2,23:58:00 t2,3,h1,24:06:00
        t3,1,h1,08:00:00 t4,1,zz,09:00:00 t5,1,a1,10:00:00
        t6,1,s1,08:00:00 t6,2,p1,08:05:00 t6,3,p2,08:07:00 t6,4,n1,08:15:00
        t7,1,n1,09:00:00""",
}
ALIASES = {
    "bus": {"h1": "Hub", "a1": "Alpha", "a2": "Alpha", "c1": "Centre"},
    "rail": {"n1": "North", "p1": "Hub", "p2": "Hub", "s1": "South"},
}
AREA = {
    "area_id": 1,
    "hub": "Hub",
    "station_stop_ids": ["p1", "p2"],
    "bus_axis": ["Hub", "Alpha", "Centre"],
    "rail_axis": ["North", "Hub", "South"],
    "rail_origin": "South",
    "left_stops": ["North", "Hub", "Alpha"],
    "centre_stop": "Centre",
    "right_stops": ["Alpha", "Hub", "South"],
}


@pytest.fixture(scope="module")
def feed(tmp_path_factory):
    feed_dir = tmp_path_factory.mktemp("example")
    for name, text in FEED_CSVS.items():
        (feed_dir / f"{name}.txt").write_text("\n".join(text.split()))
    aliases = [
        (network, stop, stop_id)
        for network, names in ALIASES.items()
        for stop_id, stop in names.items()
    ]
    config_tables = {
        "areas": [AREA],
        "area_routes": [
            {"area_id": 1, "route_id": route, "type": f"line {route}"}
            for route in ("r1", "r2", "r3")
        ],
        "stop_aliases": [
            {
                "alias_id": alias_id,
                "area_id": 1,
                "network": network,
                "stop": stop,
                "stop_id": stop_id,
            }
            for alias_id, (network, stop, stop_id) in enumerate(aliases)
        ],
    }
    for name, rows in config_tables.items():
        (feed_dir / f"{name}.jsonl").write_text("\n".join(map(json.dumps, rows)))
    return str(feed_dir)


@pytest.fixture(scope="module")
def entries(spark, feed):
    return get_area_entries(open_tables(spark, feed), "20161201")


def make_probes_df(spark, *times):
    rows = [(1, time, int(time[:2]) * 3600.0 + int(time[3:]) * 60) for time in times]
    return spark.createDataFrame(rows, "area_id long, asked string, probe_s double")


def test_any_calendar_row_activates_a_service(spark, feed):
    trips = tracing.active_trips(spark, feed).collect()
    assert sorted(trip.trip_id for trip in trips) == [
        "t1",
        "t2",
        "t4",
        "t5",
        "t6",
        "t7",
    ]


def test_route_timetable(spark, feed):
    assert_same_rows(
        extraction.route_timetable(spark, feed).select("trip_id", "type", "stops"),
        [
            (
                "t1",
                "line r1",
                [("Hub", "08:00:00"), ("Alpha", "08:04:00"), ("Centre", "08:10:00")],
            ),
            (
                "t2",
                "line r1",
                [("Centre", "23:58:00"), ("Alpha", "23:58:00"), ("Hub", "24:06:00")],
            ),
            ("t5", "line r2", [("Alpha", "10:00:00")]),
        ],
    )


def test_station_timetable(spark, feed):
    stops = [
        ("South", "08:00:00"),
        ("Hub", "08:05:00"),
        ("Hub", "08:07:00"),
        ("North", "08:15:00"),
    ]
    assert_same_rows(extraction.station_timetable(spark, feed), [(1, "t6", stops)])


def test_date_parameter_is_applied_and_validated(spark, feed):
    assert [
        row.trip_id
        for row in extraction.route_timetable(spark, feed, date="20161203").collect()
    ] == ["t3"]
    for invalid_date in ("2016-12-01", "20161301", "2016121"):
        with pytest.raises(ValueError):
            extraction.route_timetable(spark, feed, date=invalid_date)


def test_vehicle_positions(spark, entries):
    probes_df = make_probes_df(
        spark, "08:00", "08:02", "08:04", "08:06", "08:10", "10:00", "24:02"
    )
    result_df = positions.compute_vehicle_positions(
        positions.build_axis_segments(entries, timetables.ENTRY_KEYS), probes_df
    )
    assert_same_rows(
        result_df.select("asked", "trip_id", "direction", "pos"),
        [
            ("08:02", "t1", "E", 0.5),
            ("08:02", "t6", "S", 1.6),
            ("08:04", "t1", "E", 1.0),
            ("08:04", "t6", "S", 1.2),
            ("08:06", "t1", "E", 4 / 3),
            ("08:06", "t6", "S", 1.0),
            ("08:10", "t6", "S", 0.625),
            ("24:02", "t2", "W", 0.5),
        ],
    )


def test_bus_paths_are_mirrored_and_train_paths_are_split(entries):
    paths_df = trajectories.trip_paths(entries).where(col("trip_id").isin("t1", "t6"))
    assert_same_rows(
        paths_df.select("trip_id", "side", "points.x"),
        [
            ("t1", "A", [1, 2, 3]),
            ("t1", "B", [5, 4, 3]),
            ("t6", "A", [1, 1, 0]),
            ("t6", "B", [6, 5, 5]),
        ],
    )


def test_points_outside_the_window_are_flagged_not_clamped(entries):
    points_df = trajectories.compute_trajectory_points(
        entries, trajectories.TimeAxis(28860, 29040, 30)
    )
    result_df = points_df.where("trip_id = 't1' AND side = 'A'").select(
        "stop_key", "y", "in_window"
    )
    assert_same_rows(
        result_df,
        [("Hub|A", -10.0, False), ("Alpha|A", 30.0, True), ("Centre", 90.0, False)],
    )


def test_cli_writes_timetables_usable_for_vehicle_positions(
    spark, feed, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    options = [
        "--date",
        "20161201",
        "--output-dir",
        f"{tmp_path}/json",
        "--save",
        f"{tmp_path}/counts",
    ]
    cli.main(["extract_timetables", feed, *options])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/counts"),
        [
            (1, "bus", "r1", 2, 6),
            (1, "bus", "r2", 1, 1),
            (1, "bus", "r3", 0, 0),
            (1, "rail", "station", 1, 4),
        ],
    )

    area_dir = f"{get_current_version(spark, f'{tmp_path}/json').folder}/area_id=1"
    line_dfs = [
        timetables.with_line_type(
            read_timetable(spark, f"{area_dir}/timetable=bus-{line}"), line
        )
        for line in ("r1", "r3")
    ]
    buses_df = timetables.union_timetables(*line_dfs).withColumns(
        {"area_id": lit(1), "network": lit("bus")}
    )
    buses_df = axes.with_area_settings(
        buses_df, open_tables(spark, feed).areas, spread_by="trip_id"
    )
    result_df = positions.compute_vehicle_positions(
        positions.build_axis_segments(buses_df, ["trip_id"]),
        make_probes_df(spark, "08:02"),
    )
    assert_same_rows(result_df.select("type", "pos"), [("r1", 0.5)])
