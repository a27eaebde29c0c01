-- The rows and keys of each stored table, and the rows of its largest key.
SELECT table_name, sum(size)::BIGINT AS row_count, count(key) AS keys, max(size) AS largest
FROM (
    SELECT table_name, key, count(*) AS size
    FROM (
        SELECT 'stop_times' AS table_name, trip_id AS key FROM stop_times
        UNION ALL SELECT 'trips', trip_id FROM trips
        UNION ALL SELECT 'calendar_dates', service_id FROM calendar_dates
        UNION ALL SELECT 'stops', stop_id FROM stops
        UNION ALL SELECT 'routes', route_id FROM routes
        UNION ALL SELECT 'areas', area_id::VARCHAR FROM areas
        UNION ALL SELECT 'area_routes', route_id FROM area_routes
        UNION ALL SELECT 'stop_aliases', stop_id FROM stop_aliases
    )
    GROUP BY ALL
)
GROUP BY table_name
