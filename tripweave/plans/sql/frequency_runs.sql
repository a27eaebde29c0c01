-- The stretches of evenly spaced starts.
-- uses: trip_spans active_route_trips
WITH gaps AS (
    SELECT *, time_s - lag(time_s) OVER (PARTITION BY route_id, origin, destination ORDER BY time_s) AS gap
    FROM (SELECT DISTINCT route_id, origin, destination, start_s AS time_s
          FROM trip_spans JOIN active_route_trips USING (trip_id))
), changes AS (
    SELECT *, gap IS DISTINCT FROM lag(gap) OVER (PARTITION BY route_id, origin, destination ORDER BY time_s) AS opens
    FROM gaps
)
SELECT route_id, origin, destination, min(time_s) - gap AS start_s, max(time_s) AS end_s, gap AS headway_s,
       count(*) + 1 AS departures
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY route_id, origin, destination ORDER BY time_s) AS run FROM changes)
GROUP BY route_id, origin, destination, run, gap
HAVING departures >= 3
