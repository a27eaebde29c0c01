-- The rides between every two stops of a trip.
-- uses: active_calls
SELECT a.stop_id AS from_stop, b.stop_id AS to_stop, count(DISTINCT trip_id) AS trips,
       min(b.time_s - a.time_s) AS fastest_s, min(a.time_s) AS first_s, max(a.time_s) AS last_s
FROM active_calls a JOIN active_calls b USING (trip_id)
WHERE a.seq < b.seq AND a.stop_id <> b.stop_id AND a.time_s <= b.time_s
GROUP BY ALL
