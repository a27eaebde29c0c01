-- The slots of every area's three axes.
WITH lists AS (
    SELECT area_id, 'bus' AS axis, bus_axis AS names, 500 AS extent, NULL AS centre FROM areas
    UNION ALL
    SELECT area_id, 'rail', rail_axis, 500, NULL FROM areas
    UNION ALL
    SELECT area_id, 'diagram',
           [name || '|A' FOR name IN left_stops] || [centre_stop] || [name || '|B' FOR name IN right_stops],
           1180, len(left_stops)
    FROM areas
)
SELECT area_id, axis, slot::INT AS slot, stop_key,
       CASE WHEN slot < centre THEN 'A' WHEN slot > centre THEN 'B' END AS side,
       if(axis = 'diagram' AND contains(stop_key, '|'), left(stop_key, -2), stop_key) AS label,
       if(len(names) = 1, extent / 2, slot * extent / (len(names) - 1)) AS x
FROM (SELECT *, unnest(names) AS stop_key, generate_subscripts(names, 1) - 1 AS slot FROM lists)
