"""Builders for small synthetic feeds whose expected results can be computed by hand.

A trip is specified as ``"a 08:00, b 08:10"``, and each stop's ID is also its name.
"""

import datetime
import json
from collections.abc import Iterable, Mapping

from tripweave.plans.steps import DEFAULT_DATE


def at(time_str: str) -> int:
    """Convert ``HH:MM`` to seconds."""
    hours, minutes = map(int, time_str.split(":"))
    return 3600 * hours + 60 * minutes


def _parse_stop_times(trip_spec: str) -> list[tuple[str, str]]:
    return [
        (stop, f"{time_str}:00")
        for stop, time_str in map(str.split, trip_spec.split(", "))
    ]


def make_feed(trips: Mapping[str, str]) -> dict[str, list[dict]]:
    """Build feed tables for trips running on the default date. The route ID is the trip ID up to the first dash."""
    return {
        "calendar_dates": [
            {"service_id": "daily", "date": DEFAULT_DATE, "exception_type": "1"}
        ],
        "trips": [
            {
                "trip_id": trip_id,
                "route_id": trip_id.partition("-")[0],
                "service_id": "daily",
            }
            for trip_id in trips
        ],
        "stop_times": [
            {
                "trip_id": trip_id,
                "stop_sequence": str(sequence),
                "stop_id": stop,
                "departure_time": time,
            }
            for trip_id, trip_spec in trips.items()
            for sequence, (stop, time) in enumerate(_parse_stop_times(trip_spec))
        ],
    }


def make_area(**overrides) -> dict:
    """Build the row for area 1, with bus stops Hub, Mill, Centre and rail stops North, Hub, South by default."""
    return {
        "area_id": 1,
        "hub": "Hub",
        "station_stop_ids": ["Hub"],
        "bus_axis": ["Hub", "Mill", "Centre"],
        "rail_axis": ["North", "Hub", "South"],
        "rail_origin": "South",
        "left_stops": ["North", "Hub", "Mill"],
        "centre_stop": "Centre",
        "right_stops": ["Mill", "Hub", "South"],
    } | overrides


def make_aliases(**stop_ids_by_network: Iterable[str]) -> list[dict]:
    """Build stop alias rows for area 1. The stop name is the stop ID up to the first slash."""
    network_stops = [
        (network, stop_id)
        for network, stop_ids in stop_ids_by_network.items()
        for stop_id in stop_ids
    ]
    return [
        {
            "alias_id": alias_id,
            "area_id": 1,
            "network": network,
            "stop": stop_id.partition("/")[0],
            "stop_id": stop_id,
        }
        for alias_id, (network, stop_id) in enumerate(network_stops)
    ]


def make_timetable_file(file_id: int, network: str, trips: Mapping[str, str]) -> dict:
    """Build a published timetable row for area 1."""
    entries = [
        {
            "trip_id": trip_id,
            "stops": [
                {"stop": stop, "time": time}
                for stop, time in _parse_stop_times(trip_spec)
            ],
        }
        for trip_id, trip_spec in trips.items()
    ]
    return {
        "file_id": file_id,
        "area_id": 1,
        "network": network,
        "body": json.dumps(entries),
    }


def probes(*times: str, hover: str | None = None) -> list[dict]:
    """Build probe requests for a single session in area 1, with IDs starting at 1."""
    common_fields = {
        "session_id": 1,
        "area_id": 1,
        "sent_at": datetime.datetime(2016, 12, 1),
        "hover_trip_id": hover,
    }
    return [
        common_fields | {"probe_id": probe_id, "probe_s": at(time_str)}
        for probe_id, time_str in enumerate(times, start=1)
    ]


def table(columns: str, *rows: str) -> list[dict]:
    """Parse whitespace-delimited strings into rows. Omitted trailing values become null."""
    return [dict(zip(columns.split(), row.split())) for row in rows]


PUBLISHED_TIMETABLES = [
    make_timetable_file(
        1,
        "bus",
        {
            "out": "Hub 08:00, Centre 08:20",
            "back": "Centre 08:00, Mill 08:05, Mill 08:15, Hub 08:20",
        },
    ),
    make_timetable_file(2, "rail", {"up": "South 07:50, Hub 08:10"}),
]
