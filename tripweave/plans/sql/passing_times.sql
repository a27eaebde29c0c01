-- When trips pass the slots that they skip.
-- uses: drawn_segments area_axes
SELECT file_id, entry_no, seq, slot, trip_id, stop_key AS stop, t0 + (t1 - t0) * (slot - x0) / (x1 - x0) AS time_s
FROM drawn_segments s JOIN area_axes a ON a.area_id = s.area_id AND axis = network
WHERE t1 >= t0 AND slot > least(x0, x1) AND slot < greatest(x0, x1)
