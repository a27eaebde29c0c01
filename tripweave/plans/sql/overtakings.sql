-- The hops that other trips overtake.
-- uses: trip_segments active_trips
WITH hops AS (
    SELECT * FROM trip_segments SEMI JOIN active_trips USING (trip_id) WHERE to_s >= from_s
)
SELECT a.trip_id, a.segment_no, from_stop, to_stop, a.from_s, a.to_s,
       count(*) AS overtakers, max(a.to_s - b.to_s) AS saved_s
FROM hops a JOIN hops b USING (from_stop, to_stop)
WHERE a.trip_id <> b.trip_id AND b.from_s > a.from_s AND b.to_s < a.to_s
GROUP BY ALL
