-- The calls of the default date, with their places.
-- uses: trip_calls active_trips stop_parents
SELECT trip_calls.*, coalesce(parent, stop_id) AS place
FROM trip_calls LEFT JOIN stop_parents USING (stop_id)
WHERE trip_id IN (SELECT trip_id FROM active_trips)
