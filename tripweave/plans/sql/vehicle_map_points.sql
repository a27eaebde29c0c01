-- Vehicle positions on the map of two crossing axes.
-- uses: vehicle_positions
SELECT probe_id, file_id, entry_no, network, type, trip_id, direction,
       strftime(TIMESTAMP '2000-01-01' + to_seconds(floor(probe_s)), '%H:%M:%S') AS clock,
       CASE network
           WHEN 'rail' THEN if(direction = 'N', 6, -6)
           ELSE if(len(bus_axis) = 1, 250, pos * 500 / (len(bus_axis) - 1))
       END AS x,
       CASE
           WHEN network = 'rail' THEN if(len(rail_axis) = 1, 250, pos * 500 / (len(rail_axis) - 1))
           WHEN list_contains(rail_axis, hub)
           THEN if(len(rail_axis) = 1, 250, (list_position(rail_axis, hub) - 1) * 500 / (len(rail_axis) - 1))
                + if(direction = 'W', -6, 6)
       END AS y
FROM vehicle_positions
JOIN areas USING (area_id)
JOIN (SELECT DISTINCT probe_id, probe_s FROM probes) USING (probe_id)
WHERE pos IS NOT NULL
