-- Each route's trips on the default date.
-- uses: active_trips
SELECT DISTINCT route_id, trip_id FROM active_trips WHERE route_id IS NOT NULL
