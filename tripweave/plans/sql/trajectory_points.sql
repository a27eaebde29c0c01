-- The diagram's points.
-- uses: drawn_events area_axes
WITH points AS (
    SELECT file_id, entry_no, seq, side, area_id, network, type, trip_id, time_s,
           if(network = 'bus' AND stop = centre_stop, stop, stop || '|' || side) AS stop_key
    FROM (SELECT *, unnest(['A', 'B']) AS side FROM drawn_events) JOIN areas USING (area_id)
    WHERE stop IS NOT NULL AND (network = 'bus' OR list_contains(if(side = 'A', left_stops, right_stops), stop))
)
SELECT * EXCLUDE (time_s), (time_s - 18000) / 74700 * 14860 AS y, time_s BETWEEN 18000 AND 92700 AS in_window
FROM points
LEFT JOIN (SELECT area_id, stop_key, min(slot)::DOUBLE AS x FROM area_axes WHERE axis = 'diagram' GROUP BY ALL)
     USING (area_id, stop_key)
