-- Every two consecutive calls.
-- uses: trip_calls
SELECT a.trip_id, a.seq AS segment_no, a.stop_id AS from_stop, b.stop_id AS to_stop,
       a.time_s AS from_s, b.time_s AS to_s,
       max(a.time_s) OVER (PARTITION BY a.trip_id ORDER BY a.seq) AS lo_s, lo_s < to_s AS occupied
FROM trip_calls a JOIN trip_calls b ON a.trip_id = b.trip_id AND b.seq = a.seq + 1
