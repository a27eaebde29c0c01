-- The raw stop times of every trip that a correction names, in order.
-- uses: typed_stop_times
SELECT trip_id, coalesce(stops, []) AS stops
FROM (SELECT DISTINCT trip_id FROM stop_time_updates WHERE trip_id IS NOT NULL)
LEFT JOIN (
    SELECT trip_id, list({'stop_id': stop_id, 'time': departure_time}
                         ORDER BY number NULLS FIRST, departure_time NULLS FIRST, stop_id NULLS FIRST) AS stops
    FROM typed_stop_times GROUP BY trip_id
) USING (trip_id)
