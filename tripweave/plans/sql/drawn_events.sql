-- The timed stop events of known areas, numbered along their entry and given its direction.
-- uses: load_timetables locate_stops
SELECT e.*, slot, row_number() OVER (entry ORDER BY seq) AS nth, count(*) OVER entry AS timed,
       CASE e.network
           WHEN 'bus' THEN if(first_value(e.stop) OVER (entry ORDER BY seq) = hub, 'E', 'W')
           ELSE if(first_value(e.stop) OVER (entry ORDER BY seq) = rail_origin, 'S', 'N')
       END AS direction
FROM load_timetables e JOIN areas USING (area_id) JOIN locate_stops USING (file_id, entry_no, seq)
WHERE time_s IS NOT NULL
WINDOW entry AS (PARTITION BY file_id, entry_no)
