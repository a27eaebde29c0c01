-- The timed stops of extracted entries, numbered along their entry.
-- uses: extracted_entries
SELECT *, row_number() OVER (entry ORDER BY seq) AS nth, count(*) OVER entry AS timed,
       first_value(stop) OVER (entry ORDER BY seq) AS origin
FROM (
    SELECT area_id, network, selection, trip_id, seq, s.stop,
           CASE WHEN regexp_full_match(s.time, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]')
                THEN split_part(s.time, ':', 1)::INT * 3600
                   + split_part(s.time, ':', 2)::INT * 60
                   + split_part(s.time, ':', 3)::INT
           END AS time_s
    FROM (SELECT *, unnest(stops) AS s, generate_subscripts(stops, 1) AS seq FROM extracted_entries)
)
WHERE time_s IS NOT NULL
WINDOW entry AS (PARTITION BY area_id, network, selection, trip_id)
