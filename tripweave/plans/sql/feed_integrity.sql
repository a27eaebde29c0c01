-- The feed's faulty keys and the ids that lead nowhere.
WITH keys AS (
    SELECT 'trips.trip_id' AS field, trip_id AS value, to_json(t) AS content FROM trips t
    UNION ALL SELECT 'stops.stop_id', stop_id, to_json(t) FROM stops t
    UNION ALL SELECT 'routes.route_id', route_id, to_json(t) FROM routes t
), links AS (
    SELECT 'stop_times.trip_id' AS field, trip_id AS value, 'trips.trip_id' AS target FROM stop_times
    UNION ALL SELECT 'stop_times.stop_id', stop_id, 'stops.stop_id' FROM stop_times
    UNION ALL SELECT 'trips.route_id', route_id, 'routes.route_id' FROM trips
    UNION ALL SELECT 'stops.parent_station', parent_station, 'stops.stop_id' FROM stops
    UNION ALL SELECT 'trips.service_id', service_id, 'calendar_dates.service_id' FROM trips
), targets AS (
    SELECT field AS target, value FROM keys
    UNION SELECT 'calendar_dates.service_id', service_id FROM calendar_dates
)
SELECT field, 'null' AS problem, '' AS value, count(*) AS row_count
FROM (SELECT field, value FROM keys UNION ALL SELECT field, value FROM links) fields
WHERE fields.value IS NULL AND field <> 'stops.parent_station' GROUP BY field
UNION ALL
SELECT field, 'unknown', value, count(*) FROM links ANTI JOIN targets USING (target, value)
WHERE value IS NOT NULL GROUP BY field, value
UNION ALL
SELECT field, if(count(DISTINCT content) = 1, 'repeated', 'conflicting'), value, count(*) FROM keys
WHERE value IS NOT NULL GROUP BY field, value HAVING count(*) > 1
UNION ALL
SELECT k.field, 'unused', k.value, count(*) FROM keys k ANTI JOIN links l ON l.target = k.field AND l.value = k.value
WHERE k.value IS NOT NULL AND k.field <> 'stops.stop_id' GROUP BY k.field, k.value
