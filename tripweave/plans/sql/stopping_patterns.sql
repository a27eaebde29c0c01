-- Each route's sequences of stops.
-- uses: trip_calls
SELECT route_id, row_number() OVER (PARTITION BY route_id ORDER BY count(*) DESC, min(trip_id))::INT AS rank,
       stop_ids, count(*) AS trips, count(*) / sum(count(*)) OVER (PARTITION BY route_id) AS share,
       min(trip_id) AS example_trip
FROM (SELECT trip_id, list(stop_id ORDER BY seq) AS stop_ids FROM trip_calls GROUP BY trip_id)
JOIN (SELECT DISTINCT route_id, trip_id FROM trips WHERE route_id IS NOT NULL) USING (trip_id)
GROUP BY route_id, stop_ids
