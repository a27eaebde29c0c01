-- The rows of each table that the study areas need, counted by id.
-- uses: calls_at
WITH kept_trips AS (
    SELECT * FROM trips
    WHERE trip_id IN (SELECT trip_id FROM trips JOIN area_routes USING (route_id) UNION SELECT trip_id FROM calls_at)
), kept_calls AS (
    SELECT * FROM stop_times SEMI JOIN kept_trips USING (trip_id)
), served AS (
    SELECT * FROM stops SEMI JOIN kept_calls USING (stop_id)
)
SELECT table_name, id, count(*) AS row_count
FROM (
    SELECT 'trips' AS table_name, trip_id AS id FROM kept_trips
    UNION ALL SELECT 'stop_times', trip_id FROM kept_calls
    UNION ALL SELECT 'calendar_dates', service_id FROM calendar_dates SEMI JOIN kept_trips USING (service_id)
    UNION ALL SELECT 'routes', route_id FROM routes SEMI JOIN kept_trips USING (route_id)
    UNION ALL SELECT 'stops', stop_id FROM stops
              WHERE stop_id IN (SELECT stop_id FROM served UNION SELECT parent_station FROM served)
)
GROUP BY ALL
