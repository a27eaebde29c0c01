-- Every route's entries under the feed's own stop names.
-- uses: typed_stop_times active_route_trips
SELECT route_id, trip_id,
       list({'stop': name, 'time': departure_time}
            ORDER BY number NULLS FIRST, departure_time NULLS FIRST, stop_id) AS stops
FROM typed_stop_times
JOIN active_route_trips USING (trip_id)
JOIN (SELECT stop_id, min(stop_name) AS name FROM stops GROUP BY stop_id) USING (stop_id)
WHERE name IS NOT NULL
GROUP BY ALL
