-- Every call with its own or an interpolated time.
-- uses: typed_stop_times
WITH calls AS (
    SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY number, time_s NULLS FIRST, stop_id)::INT AS seq
    FROM (SELECT DISTINCT trip_id, number, time_s, stop_id FROM typed_stop_times)
    WHERE trip_id IS NOT NULL AND number IS NOT NULL AND stop_id IS NOT NULL
), timed AS (
    SELECT * FROM calls WHERE time_s IS NOT NULL
), estimates AS (
    SELECT c.*, CASE WHEN c.time_s IS NULL AND b.time_s >= a.time_s
                     THEN a.time_s + (b.time_s - a.time_s)::BIGINT * (c.seq - a.seq) // (b.seq - a.seq)
                END::INT AS estimate
    FROM calls c
    ASOF LEFT JOIN timed a ON a.trip_id = c.trip_id AND c.seq > a.seq
    ASOF LEFT JOIN timed b ON b.trip_id = c.trip_id AND c.seq < b.seq
)
SELECT trip_id, seq, stop_id, coalesce(time_s, estimate) AS time_s, estimate IS NOT NULL AS interpolated FROM estimates
