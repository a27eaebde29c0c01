-- The default date's trips on each area's chosen routes.
-- uses: active_trips
SELECT DISTINCT area_id, route_id, trip_id, type FROM area_routes JOIN active_trips USING (route_id)
