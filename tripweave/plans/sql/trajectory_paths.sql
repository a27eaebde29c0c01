-- The diagram's lines.
-- uses: trajectory_points
SELECT file_id, entry_no, side, area_id, network, type, trip_id, list({'x': x, 'y': y} ORDER BY seq) AS points
FROM trajectory_points
GROUP BY ALL
