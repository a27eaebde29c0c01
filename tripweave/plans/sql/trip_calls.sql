-- The distinct valid calls, numbered along their trip.
-- uses: typed_stop_times
SELECT *,
       row_number() OVER (PARTITION BY trip_id ORDER BY number, time_s, stop_id)::INT AS seq,
       count(*) OVER (PARTITION BY trip_id) AS calls
FROM (SELECT DISTINCT trip_id, number, time_s, stop_id FROM typed_stop_times)
WHERE trip_id IS NOT NULL AND number IS NOT NULL AND time_s IS NOT NULL AND stop_id IS NOT NULL
