"""Schemas of the input tables and timetable entries."""

# Columns of each static GTFS table. All values are read as strings to preserve leading zeros in IDs.
FEED_COLUMNS = {
    "calendar_dates": ("service_id", "date", "exception_type"),
    "trips": (
        "trip_id",
        "route_id",
        "service_id",
        "trip_headsign",
        "direction_id",
        "block_id",
    ),
    "stop_times": (
        "trip_id",
        "stop_sequence",
        "stop_id",
        "arrival_time",
        "departure_time",
        "stop_headsign",
        "pickup_type",
        "shape_dist_traveled",
    ),
    "stops": (
        "stop_id",
        "stop_name",
        "stop_lat",
        "stop_lon",
        "location_type",
        "parent_station",
        "platform_code",
        "stop_desc",
    ),
    "routes": (
        "route_id",
        "agency_id",
        "route_short_name",
        "route_long_name",
        "route_type",
    ),
}

# Required columns. Without them, a table would silently contribute no rows.
REQUIRED_FEED_COLUMNS = {
    "calendar_dates": ("service_id", "date"),
    "trips": ("trip_id", "route_id", "service_id"),
    "stop_times": ("trip_id", "stop_sequence", "stop_id", "departure_time"),
    "stops": ("stop_id",),
    "routes": ("route_id",),
}

# Composite key of a timetable. ``selection`` is the route ID of a bus timetable, or "station".
TIMETABLE_KEYS = ("area_id", "network", "selection")

# Schema of a timetable entry, which is one trip's record in a timetable.
STOPS_TYPE = "array<struct<stop:string,time:string>>"
ENTRY_TYPE = f"struct<trip_id:string,stops:{STOPS_TYPE}>"
ROUTE_ENTRIES_SCHEMA = (
    f"area_id long, route_id string, trip_id string, type string, stops {STOPS_TYPE}"
)

SCHEMAS = {
    **{
        name: ", ".join(f"{column} string" for column in columns)
        for name, columns in FEED_COLUMNS.items()
    },
    "areas": (
        "area_id long, hub string, station_stop_ids array<string>, "
        "bus_axis array<string>, rail_axis array<string>, rail_origin string, "
        "left_stops array<string>, centre_stop string, right_stops array<string>"
    ),
    "area_routes": "area_id long, route_id string, type string",
    "stop_aliases": "alias_id long, area_id long, network string, stop string, stop_id string",
    "timetable_files": "file_id long, area_id long, network string, type string, body string",
    "probes": (
        "probe_id long, session_id long, area_id long, sent_at timestamp, "
        "probe_s double, hover_trip_id string"
    ),
    "stop_time_updates": (
        "update_id long, issued_at timestamp, action string, trip_id string, "
        "stop_sequence string, stop_id string, departure_time string"
    ),
    "feed_files": "file_id long, feed_id long, file_name string, content string",
}
