-- Every two consecutive calls of the default date's trips, by route.
-- uses: trip_segments active_route_trips
SELECT route_id, trip_id, segment_no, from_stop, to_stop, from_s, to_s
FROM trip_segments JOIN active_route_trips USING (trip_id)
