-- The diagram lines of extracted entries.
-- uses: extracted_events area_axes
SELECT area_id, network, selection, trip_id, side,
       list({'x': x, 'y': (time_s - 18000) / 74700 * 14860} ORDER BY seq) AS points
FROM (
    SELECT *, if(network = 'bus' AND stop = centre_stop, stop, stop || '|' || side) AS stop_key
    FROM (SELECT *, unnest(['A', 'B']) AS side FROM extracted_events) JOIN areas USING (area_id)
    WHERE network = 'bus' OR list_contains(if(side = 'A', left_stops, right_stops), stop)
)
LEFT JOIN (SELECT area_id, stop_key, min(slot)::DOUBLE AS x FROM area_axes WHERE axis = 'diagram' GROUP BY ALL)
     USING (area_id, stop_key)
GROUP BY ALL
