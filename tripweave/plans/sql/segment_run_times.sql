-- The spread of running times between consecutive stops.
-- uses: trip_segments
SELECT from_stop, to_stop, len(runs) AS hops, runs[1] AS min_s, list_avg(runs) AS mean_s,
       runs[(hops + 1) // 2] AS p50_s, runs[(9 * hops + 9) // 10] AS p90_s, runs[-1] AS max_s
FROM (SELECT from_stop, to_stop, list_sort(list(to_s - from_s)) AS runs
      FROM trip_segments WHERE to_s >= from_s GROUP BY ALL)
