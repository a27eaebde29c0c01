-- Every stop time in its trip's order.
-- uses: typed_stop_times
SELECT trip_id,
       row_number() OVER (PARTITION BY trip_id
                          ORDER BY number NULLS FIRST, departure_time NULLS FIRST, stop_id NULLS FIRST)::INT AS seq,
       stop_id, departure_time, time_s, time_s // 86400 AS day_offset,
       strftime(TIMESTAMP '2000-01-01' + to_seconds(time_s), '%H:%M:%S') AS clock,
       left(clock, 5) AS axis_label
FROM typed_stop_times
WHERE trip_id IS NOT NULL
