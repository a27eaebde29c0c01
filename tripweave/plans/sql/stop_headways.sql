-- The gaps between each route's departures at each stop.
-- uses: trip_calls active_route_trips
SELECT route_id, stop_id, count(*) AS departures, min(time_s) AS first_s, max(time_s) AS last_s,
       min(gap) AS min_gap_s, median(gap) AS median_gap_s, max(gap) AS max_gap_s,
       sum(gap::BIGINT * gap) / (2 * sum(gap)) AS expected_wait_s
FROM (
    SELECT *, time_s - lag(time_s) OVER (PARTITION BY route_id, stop_id ORDER BY time_s) AS gap
    FROM (SELECT DISTINCT route_id, stop_id, time_s
          FROM trip_calls JOIN active_route_trips USING (trip_id) WHERE seq < calls)
)
GROUP BY ALL
