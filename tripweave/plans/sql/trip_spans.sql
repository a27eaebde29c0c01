-- Each trip's first and last call.
-- uses: trip_calls
SELECT trip_id, a.stop_id AS origin, b.stop_id AS destination, a.time_s AS start_s, b.time_s AS end_s,
       b.time_s - a.time_s AS duration_s, a.calls
FROM trip_calls a JOIN trip_calls b USING (trip_id)
WHERE a.seq = 1 AND b.seq = b.calls
