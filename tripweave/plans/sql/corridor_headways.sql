-- The hourly departures of all of an area's bus lines together.
-- uses: extracted_events
SELECT area_id, direction, stop, time_s // 3600 AS hour, count(*) AS departures,
       count(DISTINCT selection) AS routes, count(*) FILTER (gap < 120) AS bunched, max(gap) AS max_gap_s
FROM (
    SELECT *, time_s - lag(time_s) OVER (PARTITION BY area_id, direction, stop ORDER BY time_s) AS gap
    FROM (SELECT area_id, if(origin = hub, 'E', 'W') AS direction, stop, time_s, selection
          FROM extracted_events JOIN areas USING (area_id) WHERE network = 'bus' AND nth < timed)
)
GROUP BY ALL
