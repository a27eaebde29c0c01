"""Tests for the published timetable site, read the same way a viewer client reads it."""

import datetime
import itertools
import json
import shutil
from collections import defaultdict
from dataclasses import dataclass

import pytest
from pyspark.sql.functions import col, create_map, explode, lit, sequence

from tests.small_feeds import make_aliases, make_area, make_feed
from tests.support import (
    assert_matches_reference_sql,
    assert_same_rows,
    to_named_rows,
    run_sql,
    write_tables,
)
from tripweave.filesystem import absolute_uri
from tripweave.operators.timetables import get_expected_timetables
from tripweave.plans import catalog, drawing, extraction
from tripweave.plans.steps import DEFAULT_DATE, extracted_entries
from tripweave.schemas import TIMETABLE_KEYS
from tripweave.sources.tables import open_tables
from tripweave.sources.task_files import Folder
from tripweave.sources.timetable_site import INDEX, NEXT_INDEX, publish_site


def read_site_timetables(site_dir):
    """Yield each index record with its entries, after asserting that the site holds only the index and its files."""
    index = list(map(json.loads, (site_dir / INDEX).read_bytes().splitlines()))
    files_on_disk = [
        str(file.relative_to(site_dir))
        for file in site_dir.rglob("*")
        if file.is_file()
    ]
    assert sorted(files_on_disk) == sorted(
        [INDEX, *(path for record in index for path in record["files"])]
    )
    for record in index:
        yield record, [
            entry
            for path in record["files"]
            for entry in json.loads((site_dir / path).read_bytes())
        ]


def expected_entries(tables_dir, date):
    timetables = defaultdict(dict)
    for row in to_named_rows(
        run_sql(
            tables_dir,
            catalog.build_reference_query("extracted_entries").replace(
                DEFAULT_DATE, date
            ),
        )
    ):
        timetables[row[:3]][row.trip_id] = row.stops
    return timetables


def test_publish_replaces_previous_day(spark, odd_folder, tmp_path):
    result_df = extraction.publish_timetables(spark, odd_folder, str(tmp_path))
    previous = expected_entries(odd_folder, "20161130")
    current = expected_entries(odd_folder, DEFAULT_DATE)
    expected = []
    for record, entries in read_site_timetables(tmp_path):
        key = record["area_id"], record["network"], record["selection"]
        assert {entry["trip_id"]: entry["stops"] for entry in entries} == current[key]
        counts = len(current[key]), sum(map(len, current[key].values()))
        day = datetime.date(2016, 12, 1)
        changed = current[key] != previous[key]
        expected.append((*key, record["type"], day, record["files"], *counts, changed))
    assert len(expected) == len(current) and {row[-1] for row in expected} == {
        True,
        False,
    }
    assert_same_rows(result_df, expected)


def test_drawing_ignores_previously_published_timetables(spark, odd_folder, tmp_path):
    tables = open_tables(spark, odd_folder)
    timetables_df = get_expected_timetables(tables.areas, tables.area_routes)
    publish_site(
        extracted_entries(tables, tables, "20161203"),
        timetables_df,
        str(tmp_path),
        datetime.date(2016, 12, 3),
        2,
    )
    drawings_df = drawing.draw_published_timetables(spark, odd_folder, str(tmp_path))
    assert_matches_reference_sql(drawings_df, odd_folder, "draw_published_timetables")
    assert max(len(record["files"]) for record, _ in read_site_timetables(tmp_path)) > 1


def test_any_route_id_gets_unique_path_and_is_emptied_when_withdrawn(spark, tmp_path):
    routes = ["../..", "a/b", "A/B", "", "é" * 300]
    tables = make_feed({route: "Hub 08:00" for route in routes}) | {
        "areas": [make_area()],
        "stop_aliases": make_aliases(bus=["Hub"]),
    }
    for selected_routes in (routes, routes[:1]):
        tables["area_routes"] = [
            {"area_id": 1, "route_id": route, "type": "line"}
            for route in selected_routes
        ]
        tables_dir = write_tables(tmp_path / str(len(selected_routes)), tables)
        result_df = extraction.publish_timetables(
            spark, tables_dir, str(tmp_path / "site"), days=1
        )
        expected = [
            ("station", False, 0),
            *(
                (route, route not in selected_routes, int(route in selected_routes))
                for route in routes
            ),
        ]
        index = read_site_timetables(tmp_path / "site")
        actual = [
            (record["selection"], record["withdrawn"], len(entries))
            for record, entries in index
        ]
        assert_same_rows(actual, expected)
        assert_same_rows(
            result_df.select("selection", "entries"), [row[::2] for row in expected]
        )


@dataclass(frozen=True)
class FailingFolder(Folder):
    """Folder that simulates a crash at a given publish step."""

    step: str

    def write(self, path, content):
        should_truncate = self.step == "writing a file" and b'"b0"' in content
        super().write(path, content[:5] if should_truncate else content)
        if should_truncate:
            raise OSError("simulated crash")

    def rename(self, source, target):
        if self.step == target or (
            self.step == "renaming a file" and "bus-b-" in target
        ):
            raise OSError("simulated crash")
        super().rename(source, target)
        if self.step == "after each rename" and target.endswith(".json"):
            super().rename(source, target)


def inject_publish_failure(monkeypatch, site_dir, step):
    def open_folder(spark, path):
        uri = absolute_uri(spark, path)
        return FailingFolder(uri, step) if path == str(site_dir) else Folder(uri)

    monkeypatch.setattr(Folder, "at", open_folder)


def publish_day(spark, site_dir, day, **trip_counts):
    """Publish the given number of trips per route, two per file. Trips of route ``same`` do not vary by day."""
    route_col = explode(lit(list(trip_counts)))
    timetables_df = spark.range(1, 2, numPartitions=1).select(
        "id", lit("bus"), route_col, lit("line")
    )
    timetables_df = timetables_df.toDF(*TIMETABLE_KEYS, "type")
    trip_count_col = create_map(*map(lit, itertools.chain(*trip_counts.items())))[
        col("selection")
    ]
    entries_df = timetables_df.withColumn(
        "number", explode(sequence(lit(0), trip_count_col - 1))
    ).selectExpr(
        *TIMETABLE_KEYS,
        "concat(selection, number) AS trip_id",
        f"array(named_struct('stop', 'Hub', 'time', IF(selection = 'same', '8', '{day}'))) AS stops",
    )
    publish_site(
        entries_df,
        timetables_df,
        str(site_dir),
        datetime.date(2016, 12, day),
        entries_per_file=2,
    )


def read_site_files(site_dir):
    return {
        file.relative_to(site_dir): file.read_bytes()
        for file in site_dir.rglob("*")
        if file.is_file()
    }


SECOND_DAY_TRIP_COUNTS = {"same": 1, "a": 9, "b": 1, "new": 1}


@pytest.fixture(scope="module")
def two_days(spark, tmp_path_factory):
    """Return a site directory with day 1 published, and a copy with day 2 published on top."""
    day1_dir = tmp_path_factory.mktemp("first")
    day2_dir = tmp_path_factory.mktemp("second") / "site"
    publish_day(spark, day1_dir, 1, same=1, a=1, b=1, gone=1)
    publish_day(spark, shutil.copytree(day1_dir, day2_dir), 2, **SECOND_DAY_TRIP_COUNTS)
    return day1_dir, day2_dir


def run_interrupted_publish(spark, monkeypatch, site_dir, step):
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="simulated crash"
    ):
        inject_publish_failure(patch, site_dir, step)
        publish_day(spark, site_dir, 2, **SECOND_DAY_TRIP_COUNTS)


@pytest.mark.parametrize(
    "step", ["writing a file", NEXT_INDEX, "renaming a file", INDEX]
)
def test_crash_leaves_indexed_files_valid_and_rerun_matches_clean_run(
    spark, two_days, tmp_path, monkeypatch, step
):
    day1_dir, day2_dir = two_days
    site_dir = shutil.copytree(day1_dir, tmp_path / "crashing")
    run_interrupted_publish(spark, monkeypatch, site_dir, step)
    assert (site_dir / INDEX).read_bytes() == (day1_dir / INDEX).read_bytes()
    assert all(
        read_site_files(site_dir)[path]
        in (old_content, read_site_files(day2_dir)[path])
        for path, old_content in read_site_files(day1_dir).items()
    )
    publish_day(spark, site_dir, 2, **SECOND_DAY_TRIP_COUNTS)
    assert read_site_files(site_dir) == read_site_files(day2_dir)


def test_next_publish_recovers_paths_from_interrupted_publish(
    spark, two_days, tmp_path, monkeypatch
):
    site_dir = shutil.copytree(two_days[0], tmp_path / "crashing")
    run_interrupted_publish(spark, monkeypatch, site_dir, INDEX)
    # Truncate the index to simulate external corruption.
    (site_dir / INDEX).write_bytes((site_dir / INDEX).read_bytes()[:-150])
    publish_day(spark, site_dir, 3, b=1)
    times_by_route = {
        record["selection"]: [entry["stops"][0]["time"] for entry in entries]
        for record, entries in read_site_timetables(site_dir)
    }
    assert times_by_route == {"b": ["3"], "same": [], "a": [], "gone": [], "new": []}


def test_unchanged_files_are_not_rewritten_and_rename_is_idempotent(
    spark, two_days, tmp_path, monkeypatch
):
    site_dir = shutil.copytree(two_days[0], tmp_path / "site")
    inodes = {file: file.stat().st_ino for file in site_dir.glob("1/*")}
    inject_publish_failure(monkeypatch, site_dir, "after each rename")
    for _ in range(2):
        publish_day(spark, site_dir, 2, **SECOND_DAY_TRIP_COUNTS)
        assert read_site_files(site_dir) == read_site_files(two_days[1])
    assert [
        file.name.split("-")[1]
        for file, inode in inodes.items()
        if file.stat().st_ino == inode
    ] == ["same"]
    assert {
        record["selection"]
        for record, _ in read_site_timetables(site_dir)
        if not record["changed"]
    } == {"same"}
