-- The trips that leave each stop per ten minutes.
-- uses: typed_stop_times active_trips
SELECT stop_id, time_s // 600 * 600 AS window_s,
       strftime(TIMESTAMP '2000-01-01' + to_seconds(time_s // 600 * 600), '%H:%M') AS label,
       count(DISTINCT trip_id) AS trips, min(time_s) AS first_s, max(time_s) AS last_s
FROM typed_stop_times SEMI JOIN active_trips USING (trip_id)
WHERE stop_id IS NOT NULL AND time_s IS NOT NULL
GROUP BY ALL
