-- The hops far from their pair's median.
-- uses: trip_segments
WITH hops AS (
    SELECT trip_id, segment_no, from_stop, to_stop, to_s - from_s AS run_s,
           median(to_s - from_s) OVER (PARTITION BY from_stop, to_stop) AS median_s
    FROM trip_segments
)
SELECT * FROM hops
WINDOW pair AS (PARTITION BY from_stop, to_stop)
QUALIFY count(*) OVER pair >= 5 AND abs(run_s - median_s) > greatest(120, 5 * median(abs(run_s - median_s)) OVER pair)
