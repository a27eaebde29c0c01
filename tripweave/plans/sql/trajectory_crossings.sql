-- Every two segments whose order along the axis is reversed during their common time.
-- uses: drawn_segments
WITH pairs AS (
    SELECT a, b, greatest(a.t0, b.t0) AS lo, least(a.t1, b.t1) AS hi,
           (a.t1 - a.t0)::BIGINT AS ta, (b.t1 - b.t0)::BIGINT AS tb, a.x1 - a.x0 AS xa, b.x1 - b.x0 AS xb
    FROM drawn_segments a JOIN drawn_segments b
      ON a.area_id = b.area_id AND a.network = b.network AND a.t0 < b.t1 AND b.t0 < a.t1
    WHERE a.t0 < a.t1 AND b.t0 < b.t1 AND (a.file_id, a.entry_no) < (b.file_id, b.entry_no)
), leads AS (
    SELECT *, (a.x0 - b.x0) * ta * tb + (lo - a.t0) * xa * tb - (lo - b.t0) * xb * ta AS at_lo,
              (a.x0 - b.x0) * ta * tb + (hi - a.t0) * xa * tb - (hi - b.t0) * xb * ta AS at_hi
    FROM pairs
)
SELECT a.file_id AS file_a, a.entry_no AS entry_a, a.seq AS seq_a,
       b.file_id AS file_b, b.entry_no AS entry_b, b.seq AS seq_b,
       if(xa * xb < 0, 'meet', 'overtake') AS kind,
       lo - at_lo / (xa * tb - xb * ta) AS time_s,
       a.x0 + (time_s - a.t0) * xa / ta AS pos
FROM leads
WHERE sign(at_lo) * sign(at_hi) < 0
