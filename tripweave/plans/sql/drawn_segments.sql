-- Consecutive published stops that are timed and on the axis.
-- uses: drawn_events
SELECT file_id, entry_no, seq, trip_id, area_id, network, time_s AS t0, slot AS x0,
       lead(time_s) OVER entry AS t1, lead(slot) OVER entry AS x1
FROM drawn_events
WHERE slot IS NOT NULL
WINDOW entry AS (PARTITION BY file_id, entry_no ORDER BY seq)
