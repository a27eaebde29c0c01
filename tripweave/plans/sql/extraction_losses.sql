-- How many trips and stop times of each timetable are left after each step.
-- uses: trips_on_routes station_trips calls_at first_aliases typed_stop_times
WITH expected AS (
    SELECT area_id, 'bus' AS network, route_id AS selection FROM area_routes
    UNION SELECT area_id, 'rail', 'station' FROM areas
), listed AS (
    SELECT area_id, 'bus' AS network, route_id AS selection, count(DISTINCT trip_id) AS listed_trips
    FROM area_routes JOIN trips USING (route_id) GROUP BY ALL
    UNION ALL
    SELECT area_id, 'rail', 'station', count(DISTINCT trip_id) FROM calls_at JOIN trips USING (trip_id) GROUP BY ALL
), selected AS (
    SELECT area_id, 'bus' AS network, route_id AS selection, trip_id FROM trips_on_routes
    UNION ALL SELECT area_id, 'rail', 'station', trip_id FROM station_trips
), fated AS (
    SELECT area_id, network, selection, trip_id,
           CASE WHEN stop IS NULL THEN 'unaliased'
                WHEN time_s IS NULL THEN 'untimed'
                WHEN list_contains(if(network = 'bus', bus_axis, rail_axis), stop) THEN 'usable'
                ELSE 'off_axis'
           END AS fate
    FROM selected JOIN typed_stop_times USING (trip_id)
    LEFT JOIN first_aliases USING (area_id, network, stop_id) LEFT JOIN areas USING (area_id)
)
SELECT area_id, network, selection, coalesce(any_value(listed_trips), 0) AS listed_trips,
       count(DISTINCT trip_id) AS active_trips, count(DISTINCT trip_id) FILTER (fate <> 'unaliased') AS entries,
       count(fate) AS calls, count(*) FILTER (fate = 'unaliased') AS unaliased,
       count(*) FILTER (fate = 'untimed') AS untimed, count(*) FILTER (fate = 'off_axis') AS off_axis,
       count(*) FILTER (fate = 'usable') AS usable
FROM expected LEFT JOIN listed USING (area_id, network, selection)
LEFT JOIN selected USING (area_id, network, selection) LEFT JOIN fated USING (area_id, network, selection, trip_id)
GROUP BY area_id, network, selection
