-- The published entries under way at each probe.
-- uses: drawn_events
SELECT probe_id, s.*
FROM (SELECT DISTINCT * FROM probes) p
JOIN (SELECT file_id, entry_no, area_id, trip_id, direction,
             arg_min(time_s, seq) AS start_s, arg_max(time_s, seq) AS end_s
      FROM drawn_events GROUP BY ALL) s
  ON p.area_id = s.area_id AND start_s < probe_s AND probe_s < end_s
