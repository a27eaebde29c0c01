-- A full extraction of the route timetables from the corrected stop times.
-- uses: typed_stop_times latest_updates trips_on_routes first_aliases
SELECT area_id, route_id, trip_id, type,
       list({'stop': stop, 'time': departure_time}
            ORDER BY number NULLS FIRST, departure_time NULLS FIRST, stop_id) AS stops
FROM (
    SELECT trip_id, number, stop_id, departure_time
    FROM typed_stop_times ANTI JOIN latest_updates USING (trip_id, number)
    UNION ALL
    SELECT trip_id, number, stop_id, departure_time FROM latest_updates WHERE action = 'upsert'
)
JOIN trips_on_routes USING (trip_id)
JOIN first_aliases USING (area_id, stop_id)
WHERE network = 'bus'
GROUP BY ALL
