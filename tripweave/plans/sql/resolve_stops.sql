-- The named stop times of every timetable.
-- uses: trips_on_routes station_trips first_aliases
SELECT area_id, network, selection, trip_id, stop_sequence, stop_id, stop, departure_time
FROM (
    SELECT area_id, 'bus' AS network, route_id AS selection, trip_id FROM trips_on_routes
    UNION ALL
    SELECT area_id, 'rail', 'station', trip_id FROM station_trips
)
JOIN stop_times USING (trip_id)
JOIN first_aliases USING (area_id, network, stop_id)
