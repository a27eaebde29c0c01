"""Tests for parsing transit operators' raw CSV files, using the standard library's CSV reader as the reference."""

import re
from collections import defaultdict

import pytest

from tests.brute_force import read_feed_records
from tests.support import assert_same_rows, write_tables
from tripweave.plans import extraction


@pytest.mark.job("read_operator_feeds")
def test_columns_are_mapped_by_file_header(result, folder):
    assert_same_rows(result, read_feed_records(folder))


def test_long_quoted_field_is_not_truncated(spark, tmp_path):
    stop_name = 'a "b", ' * 50_000
    content = 'stop_name,stop_id\n"' + stop_name.replace('"', '""') + '",007'
    feed_file = {
        "file_id": 1,
        "feed_id": 1,
        "file_name": "stops.txt",
        "content": content,
    }
    tables_dir = write_tables(tmp_path, {"feed_files": [feed_file]})
    assert_same_rows(
        extraction.read_operator_feeds(spark, tables_dir).select(
            "stop_id", "stop_name"
        ),
        [("007", stop_name)],
    )


def timetable_order(call):
    sequence_match = re.fullmatch("[0-9]{1,9}", call["stop_sequence"] or "")
    return (
        int(sequence_match.group()) if sequence_match else -1,
        call["departure_time"] or "",
        call["stop_id"],
    )


@pytest.mark.job("operator_feed_timetables")
def test_timetables_are_built_per_feed(result, folder):
    feeds = defaultdict(lambda: defaultdict(list))
    for record in read_feed_records(folder):
        feeds[record["feed_id"]][record["file_name"]].append(record)

    expected = []
    for feed_id, files in feeds.items():
        active_services = {
            row["service_id"]
            for row in files["calendar_dates.txt"]
            if row["date"] == "20161201"
        } - {None}
        names_by_stop = defaultdict(list)
        for stop in files["stops.txt"]:
            if stop["stop_id"] and stop["stop_name"]:
                names_by_stop[stop["stop_id"]].append(stop["stop_name"])
        active_trips = {
            (row["route_id"], row["trip_id"])
            for row in files["trips.txt"]
            if row["service_id"] in active_services
        }
        named_calls = sorted(
            (row for row in files["stop_times.txt"] if row["stop_id"] in names_by_stop),
            key=timetable_order,
        )
        for route_id, trip_id in active_trips:
            calls = [call for call in named_calls if call["trip_id"] == trip_id]
            if route_id and trip_id and calls:
                stops = [
                    (min(names_by_stop[call["stop_id"]]), call["departure_time"])
                    for call in calls
                ]
                expected.append((feed_id, route_id, trip_id, stops))
    assert expected
    assert_same_rows(result, expected)
