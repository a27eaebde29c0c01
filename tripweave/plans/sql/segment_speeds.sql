-- Each route's speed between consecutive stops, and how often it is too fast for its mode.
-- uses: trip_segments stop_locations
WITH hops AS (
    SELECT route_id, from_stop, to_stop, to_s - from_s AS run_s,
           2 * 6371000 * asin(least(1, sqrt(
               pow(sin(radians(b.lat - a.lat) / 2), 2)
               + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS distance_m,
           3.6 * distance_m / (to_s - from_s + 60) AS kmh,
           CASE route_type WHEN '0' THEN 80 WHEN '1' THEN 120 WHEN '3' THEN 130 WHEN '4' THEN 80 ELSE 350 END AS allowed
    FROM trip_segments
    JOIN (SELECT DISTINCT route_id, trip_id FROM trips WHERE route_id IS NOT NULL) USING (trip_id)
    LEFT JOIN (SELECT route_id, min(route_type) AS route_type FROM routes GROUP BY route_id) USING (route_id)
    JOIN stop_locations a ON a.stop_id = from_stop
    JOIN stop_locations b ON b.stop_id = to_stop
    WHERE to_s >= from_s
)
SELECT route_id, from_stop, to_stop, distance_m, count(*) AS hops,
       3.6 * sum(distance_m) / nullif(sum(run_s), 0) AS mean_kmh, count(*) FILTER (kmh > allowed) AS too_fast
FROM hops
GROUP BY ALL
