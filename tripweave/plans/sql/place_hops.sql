-- The default date's hops between places that do not go back in time.
-- uses: active_calls
SELECT DISTINCT a.place AS from_place, b.place AS to_place, a.time_s AS from_s, b.time_s AS to_s
FROM active_calls a JOIN active_calls b ON a.trip_id = b.trip_id AND b.seq = a.seq + 1
WHERE b.time_s >= a.time_s
