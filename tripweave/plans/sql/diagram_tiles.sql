-- The visible part of every diagram line, cut at whole hours, in pixels.
-- uses: trajectory_points load_timetables
WITH pieces AS (
    SELECT p.*, time_s AS t0, lead(time_s) OVER line AS t1, lead(x) OVER line AS next_x,
           len(left_stops) + len(right_stops) AS gaps
    FROM trajectory_points p JOIN areas USING (area_id) JOIN load_timetables USING (file_id, entry_no, seq)
    WINDOW line AS (PARTITION BY file_id, entry_no, side ORDER BY seq)
), cuts AS (
    SELECT *, least(top_s + 3600, 92700) AS bottom_s,
           least(greatest(t0, top_s), bottom_s) AS s0, least(greatest(t1, top_s), bottom_s) AS s1
    FROM pieces, generate_series(18000, 92699, 3600) tiles(top_s)
    WHERE x IS NOT NULL AND next_x IS NOT NULL
      AND if(t0 = t1, t0 >= top_s AND (t0 < bottom_s OR (t0 = 92700 AND bottom_s = 92700)), s0 <> s1)
)
SELECT area_id, ((top_s - 18000) // 3600)::INT AS tile, file_id, entry_no, side, seq, network, type, trip_id,
       if(gaps = 0, 590, (x + (next_x - x) * if(t0 = t1, 0, (s0 - t0) / (t1 - t0))) * 1180 / gaps) AS x1,
       (s0 - 18000) / 74700 * 14860 AS y1,
       if(gaps = 0, 590, (x + (next_x - x) * if(t0 = t1, 1, (s1 - t0) / (t1 - t0))) * 1180 / gaps) AS x2,
       (s1 - 18000) / 74700 * 14860 AS y2
FROM cuts
