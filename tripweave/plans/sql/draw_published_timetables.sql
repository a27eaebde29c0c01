-- Each extracted entry's label, direction, diagram lines and positions.
-- uses: extracted_entries extracted_events feed_to_positions feed_to_trajectories
SELECT area_id, network, selection, trip_id, type,
       CASE WHEN nth IS NULL THEN NULL
            WHEN network = 'bus' THEN if(origin = hub, 'E', 'W')
            ELSE if(origin = rail_origin, 'S', 'N')
       END AS direction,
       coalesce(a.points, []) AS path_a, coalesce(b.points, []) AS path_b, coalesce(positions, []) AS positions
FROM extracted_entries JOIN areas USING (area_id)
LEFT JOIN (SELECT DISTINCT area_id, 'bus' AS network, route_id AS selection, type FROM area_routes)
     USING (area_id, network, selection)
LEFT JOIN (FROM extracted_events WHERE nth = 1) USING (area_id, network, selection, trip_id)
LEFT JOIN (FROM feed_to_trajectories WHERE side = 'A') a USING (area_id, network, selection, trip_id)
LEFT JOIN (FROM feed_to_trajectories WHERE side = 'B') b USING (area_id, network, selection, trip_id)
LEFT JOIN (
    SELECT area_id, network, selection, trip_id, list({'probe_s': probe_s, 'pos': pos} ORDER BY probe_s) AS positions
    FROM feed_to_positions
    GROUP BY ALL
) USING (area_id, network, selection, trip_id)
