-- Every published stop event.
-- uses: published_entries
SELECT file_id, entry_no, seq::INT AS seq, area_id, network, type, trip_id, s.stop, s.time,
       CASE WHEN regexp_full_match(s.time, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]')
            THEN split_part(s.time, ':', 1)::INT * 3600
               + split_part(s.time, ':', 2)::INT * 60
               + split_part(s.time, ':', 3)::INT
       END AS time_s
FROM (SELECT *, unnest(stops) AS s, generate_subscripts(stops, 1) AS seq FROM published_entries)
