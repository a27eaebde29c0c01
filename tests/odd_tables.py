"""Generate small, randomized input tables full of edge cases. All data is synthetic.

IDs and times are drawn from small pools, so ties, duplicates, cycles and conflicting records are common.
"""

import datetime
import json
import random

# Synthetic malformed values, modeled on those found in real feeds.
INVALID_TIMES = [
    "",
    "8:5:00",
    "08:60:00",
    "100:00:00",
    " 08:00:00",
    "08:00:00\n",
    "０８:００:００",
    "n/a",
]
INVALID_SEQUENCES = ["", "x", "-1", "+2", "1.0", " 3", "4\n", "1234567890"]
INVALID_DATES = ["20161131", "2016-12-01", "18991231", "2016120", "20161201 ", None]
INVALID_BODIES = [
    None,
    "",
    "null",
    "<p>not found</p>",
    '[{"trip_id":"p1","stops":[{"stop":"Hub"',
    '{"trip_id":"p1","stops":[]}',
    "[] trailing",
    "[],[]",
    "[1]",
    "[null]",
    "[{'trip_id':'p1'}]",
    '[{"trip_id":7,"stops":[]}]',
    '[{"trip_id":"p1","stops":"none"}]',
    '[{"trip_id":"p1","stops":[null]}]',
    '[{"trip_id":"p1","stops":[{"stop":"Hub","time":480}]}]',
]

EDGE_CASE_IDS = [
    "01",
    "02",
    " 1",
    "",
    "é",
    "e\N{COMBINING ACUTE ACCENT}",
    'a,"b"',
    "\N{BUS}",
    "ｚ",
]
STOP_IDS = [*map(str, range(1, 19)), *EDGE_CASE_IDS]
ROUTE_IDS = ["1", "01", "r/2", "r=3", "station", "", "ř-4"]
SERVICE_IDS = ["1", "01", "wk", "sa", "night", "twin"]
PLACE_NAMES = [
    "Hub",
    "hub",
    "Alpha",
    "Bêta",
    'Old "Kiln"',
    "A|B",
    "Centre",
    "North",
    "South",
    "Hub|A",
    "",
]
FEED_STOP_NAMES = [
    "Café Plein",
    "CAFE\N{COMBINING ACUTE ACCENT}  plein",
    "cafe plein",
    "Mill",
    "mill.",
    "--",
    "",
    None,
]
DATES = [f"201611{day}" for day in range(21, 31)] + [
    f"201612{day:02d}" for day in range(1, 10)
]
START_TIME = datetime.datetime(2016, 11, 30, 23, 50, tzinfo=datetime.UTC)


def format_service_time(seconds: int, padded: bool = True) -> str:
    """Format seconds since the start of the service day as a GTFS time string."""
    hours = f"{seconds // 3600:02d}" if padded else str(seconds // 3600)
    return f"{hours}:{seconds // 60 % 60:02d}:{seconds % 60:02d}"


class _RandomDataGenerator(random.Random):
    def maybe(self, value, *alternatives, rate=0.06):
        """Return ``value`` or, with probability ``rate``, a random choice among ``None`` and ``alternatives``."""
        return self.choice([None, *alternatives]) if self.random() < rate else value

    def repeated(self, rows: list) -> list:
        rows = rows + self.sample(rows, len(rows) // 8)
        self.shuffle(rows)
        return rows

    def times(self, count: int) -> list:
        current_s = self.choice(
            [17700, 28800, 28800, 28800, 28800, 29400, 30600, 86100, 92400, 172900]
        )
        current_s += 60 * self.randrange(6)
        time_strings = []
        for _ in range(count):
            time_strings.append(
                self.maybe(
                    format_service_time(current_s, self.random() < 0.8),
                    *INVALID_TIMES,
                    None,
                    None,
                    None,
                    rate=0.1,
                )
            )
            current_s += self.choice(
                [-420, -60, 0, 45, 60, 120, 180, 180, 300, 300, 600, 900]
            )
        return time_strings


def _generate_feed(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    stop_patterns = [rng.sample(STOP_IDS[:14], rng.randint(2, 6)) for _ in range(7)]
    stop_patterns += [["1", "2"] * 4, STOP_IDS[14:18], STOP_IDS[18:], ["lonely"]]
    trips, stop_times, trip_stop_times = [], [], []
    for trip_index in range(150):
        trip_id = rng.choice(["", "0", "t"]) + str(trip_index)
        pattern_index = rng.randrange(len(stop_patterns))
        if not trip_stop_times or rng.random() > 0.12:
            stops = [
                stop for stop in stop_patterns[pattern_index] if rng.random() < 0.9
            ][:: rng.choice([1, 1, 1, -1])]
            trip_stop_times = list(zip(stops, rng.times(len(stops))))
        sequence = rng.choice([0, 1, 8])
        for stop, time in trip_stop_times:
            sequence += rng.choice([1, 1, 1, 1, 1, 5, 0])
            stop_times.append(
                {
                    "trip_id": rng.maybe(trip_id, "ghost", rate=0.02),
                    "stop_sequence": rng.maybe(
                        str(sequence), f"0{sequence}", *INVALID_SEQUENCES
                    ),
                    "stop_id": rng.maybe(stop, rate=0.02),
                    "arrival_time": rng.maybe(time, "08:30:00"),
                    "departure_time": time,
                    "stop_headsign": rng.maybe(
                        None, 'via "A",\nthen B', " padded ", "back\\slash"
                    ),
                }
            )
        for _ in range(rng.choice([0, *[1] * 12, 2, 2, 3])):
            trips.append(
                {
                    "trip_id": rng.maybe(trip_id, "unused", rate=0.03),
                    "route_id": rng.maybe(
                        ROUTE_IDS[pattern_index % len(ROUTE_IDS)], "nowhere", "1"
                    ),
                    "service_id": rng.maybe(rng.choice(SERVICE_IDS), "never"),
                    "direction_id": rng.maybe(rng.choice("012")),
                    "block_id": rng.maybe(rng.choice("abcd"), rate=0.3),
                }
            )
    for minute in (0, 10, 20, 30, 35, 40, 40, 45, 60, 70, 80, 100):
        trips.append(
            {
                **trips[0],
                "trip_id": f"shuttle{len(trips)}",
                "route_id": "01",
                "service_id": "wk",
            }
        )
        for index, stop in enumerate(["3", "4"]):
            time = format_service_time(36000 + 60 * (minute + index))
            stop_time = {
                "stop_sequence": str(index),
                "stop_id": stop,
                "departure_time": time,
            }
            stop_times.append({"trip_id": trips[-1]["trip_id"], **stop_time})
    calendar = [
        {
            "service_id": rng.maybe(service),
            "date": rng.maybe(date, *INVALID_DATES),
            "exception_type": rng.choice("1112"),
        }
        for service in SERVICE_IDS[:-1]
        for date in [
            *rng.choices(DATES, k=16),
            *(["20161201"] if service != "sa" else []),
        ]
    ]
    calendar += [
        {**row, "service_id": "twin"} for row in calendar if row["service_id"] == "wk"
    ]
    stops = []
    for stop_id in [*STOP_IDS[1:], *rng.sample(STOP_IDS, 6), "st", None]:
        lat, lon = rng.choice(
            [(52.0, 4.3), (52.0, 4.3), (-16.5, 179.996), (-16.5, -180), (89.996, 0)]
        )
        stops.append(
            {
                "stop_id": stop_id,
                "stop_name": rng.choice(FEED_STOP_NAMES),
                "stop_lat": rng.maybe(
                    f"{lat + rng.randrange(4) / 900:.6f}", "52,1", "91", "5e1"
                ),
                "stop_lon": rng.maybe(
                    f"{lon + rng.randrange(4) / 900:.6f}", "181", "+4.3"
                ),
                "parent_station": rng.maybe(None, "st", "st", "3", "gone", rate=0.3),
            }
        )
    stops.append(
        {"stop_id": "lonely", "stop_name": "Mill", "stop_lat": "0.0", "stop_lon": "-0"}
    )
    routes = [
        {
            "route_id": route,
            "agency_id": rng.choice(["A", "A", "B", "all", None]),
            "route_type": rng.choice([*"02233", None]),
        }
        for route in [*ROUTE_IDS, *rng.sample(ROUTE_IDS, 3), "idle", None]
    ]
    tables = {
        "trips": trips,
        "stop_times": stop_times,
        "calendar_dates": calendar,
        "stops": stops,
        "routes": routes,
    }
    return {name: rng.repeated(rows) for name, rows in tables.items()}


def _generate_areas(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    def sample_place_names(count: int) -> list:
        return [rng.maybe(name) for name in rng.choices(PLACE_NAMES, k=count)]

    areas = [
        {
            "area_id": area_id,
            "hub": "Hub",
            "station_stop_ids": [
                rng.maybe(stop, "gone")
                for stop in rng.choices(STOP_IDS[:14], k=size // 2)
            ],
            "bus_axis": sample_place_names(size),
            "rail_axis": sample_place_names(size),
            "rail_origin": "South",
            "left_stops": sample_place_names(size // 2),
            "centre_stop": centre,
            "right_stops": sample_place_names(size // 2),
        }
        for area_id, size, centre in [
            (1, 14, "Centre"),
            (2, 9, "Hub|A"),
            (3, 1, "Hub"),
            (4, 0, "Centre"),
        ]
    ]
    area_routes = [
        {"area_id": area_id, "route_id": route, "type": f"line {route}"}
        for area_id in (1, 2, 3, 99)
        for route in rng.sample([*ROUTE_IDS, "idle"], 5)
    ]
    aliases = [
        {
            "alias_id": alias_id,
            "area_id": rng.choice([1, 1, 1, 2, 2, 3, 99]),
            "network": rng.choice(["bus"] * 5 + ["rail"] * 5 + ["tram"]),
            "stop": rng.choice([*PLACE_NAMES, "Hub", "Hub", "Hub", "Centre", "Centre"]),
            "stop_id": rng.choice([*STOP_IDS, "gone"]),
        }
        for alias_id in rng.sample(range(1000), 190)
    ]
    return {
        "areas": areas,
        "area_routes": rng.repeated(area_routes),
        "stop_aliases": aliases,
    }


def _generate_timetable_files(rng: _RandomDataGenerator) -> list[dict]:
    def randomly_omit_nulls(**fields) -> dict:
        return {
            name: value
            for name, value in fields.items()
            if value is not None or rng.random() < 0.5
        }

    def generate_entry() -> dict:
        stops = [
            randomly_omit_nulls(
                stop=rng.maybe(rng.choice([*PLACE_NAMES, "Hub"]), "Elsewhere"),
                time=time,
            )
            for time in rng.times(rng.randrange(7))
        ]
        note = rng.maybe(None, {"time": 5}, [1], 'says "stop": 1')
        return randomly_omit_nulls(
            trip_id=rng.maybe(f"p{rng.randrange(12)}"),
            stops=rng.maybe(stops),
            note=note,
        )

    bodies = [
        json.dumps(
            rng.repeated([generate_entry() for _ in range(9)]),
            indent=rng.choice([None, 2]),
            ensure_ascii=bool(n % 2),
        )
        for n in range(22)
    ]
    return [
        {
            "file_id": file_id,
            "area_id": rng.choice([1, 1, 1, 1, 2, 2, 3, 4, 99]),
            "network": rng.choice(["bus"] * 5 + ["rail"] * 5 + ["tram"]),
            "type": rng.choice([None, "x", ""]),
            "body": body,
        }
        for file_id, body in enumerate(
            rng.repeated([*bodies, *INVALID_BODIES, "[]", " [ ] "])
        )
    ]


def _generate_probes(rng: _RandomDataGenerator) -> list[dict]:
    edge_case_times = [
        -5.0,
        1e18,
        float("nan"),
        float("inf"),
        18000.0,
        86400.0,
        86580.5,
        92700.0,
    ]
    return [
        {
            "probe_id": probe_id,
            "session_id": rng.choice([1, 1, 1, 2, 3, 4]),
            "area_id": rng.choice([1, 1, 1, 1, 1, 2, 3, 4, 99]),
            "sent_at": START_TIME + datetime.timedelta(minutes=rng.randrange(25)),
            "probe_s": rng.maybe(
                28800 + 60 * rng.randrange(14) + rng.choice([0.0, 0.0, 0.25]),
                *edge_case_times,
                rate=0.2,
            ),
            "hover_trip_id": rng.maybe(f"p{rng.randrange(14)}", rate=0.5),
        }
        for probe_id in range(90)
    ]


def _generate_updates(rng: _RandomDataGenerator, stop_times: list[dict]) -> list[dict]:
    target_rows = rng.sample(stop_times, 70)
    return [
        {
            "update_id": update_id,
            "issued_at": START_TIME - datetime.timedelta(days=rng.randrange(3)),
            "action": rng.maybe(
                rng.choice(["upsert", "upsert", "delete"]), "UPSERT", "patch"
            ),
            "trip_id": rng.maybe(stop_time["trip_id"], "unused", "new"),
            "stop_sequence": rng.maybe(
                stop_time["stop_sequence"],
                f"0{stop_time['stop_sequence']}",
                "77",
                rate=0.2,
            ),
            "stop_id": rng.maybe(rng.choice(STOP_IDS)),
            "departure_time": rng.times(1)[0],
        }
        for update_id, stop_time in enumerate(rng.choices(target_rows, k=160))
    ]


def _generate_feed_files(
    rng: _RandomDataGenerator, feed: dict[str, list[dict]]
) -> list[dict]:
    def format_csv_line(values: list) -> str:
        texts = [(value or "").replace("\n", " ") for value in values]
        quoted = ('"' + text.replace('"', '""') + '"' for text in texts)
        return ",".join(
            q if set(text) & set('",') or rng.random() < 0.2 else text
            for text, q in zip(texts, quoted)
        )

    files = []
    for feed_id in range(5):
        for name in ("calendar_dates", "trips", "stops", "stop_times", "routes"):
            columns = rng.sample([*feed[name][0], "extra"], len(feed[name][0]) + 1)
            header = (
                [*columns, columns[0]]
                if (feed_id, name) != (2, "stop_times")
                else ["trip_id", "stop_id"]
            )
            lines = [format_csv_line(header)]
            for row in rng.sample(feed[name], len(feed[name]) * 2 // 3):
                values = [row.get(column) for column in header[: len(columns)]]
                fields = rng.choice([values] * 8 + [values[:-2], [*values, "x", "y"]])
                lines += [format_csv_line(fields)] * rng.choice([1] * 9 + [2])
            line_ending = rng.choice(["\n", "\r\n", "\n\r\n"])
            prefix = rng.choice(["", "\N{BYTE ORDER MARK}", "\n"])
            content = prefix + line_ending.join(lines) + rng.choice(["", line_ending])
            if (feed_id, name) != (3, "trips"):
                content = "" if (feed_id, name) == (4, "stops") else content
                file = {
                    "feed_id": feed_id,
                    "file_name": f"{name}.txt",
                    "content": content,
                }
                files.append({"file_id": len(files), **file})
    return files


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all input tables as lists of dicts. The output is deterministic for a given seed."""
    rng = _RandomDataGenerator(seed)
    feed = _generate_feed(rng)
    return {
        **feed,
        **_generate_areas(rng),
        "timetable_files": _generate_timetable_files(rng),
        "probes": rng.repeated(_generate_probes(rng)),
        "stop_time_updates": rng.repeated(_generate_updates(rng, feed["stop_times"])),
        "feed_files": _generate_feed_files(rng, feed),
    }
