-- Every place's departures in order.
-- uses: active_calls
SELECT c.place, row_number() OVER (PARTITION BY c.place ORDER BY c.time_s, trip_id, c.number, c.stop_id) AS position,
       c.time_s, strftime(TIMESTAMP '2000-01-01' + to_seconds(c.time_s), '%H:%M') AS label,
       trip_id, c.stop_id, terminus.place AS destination
FROM active_calls c JOIN active_calls terminus USING (trip_id)
WHERE c.seq < c.calls AND terminus.seq = terminus.calls
