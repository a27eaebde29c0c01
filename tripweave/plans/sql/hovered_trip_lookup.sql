-- The paths and position of the trip under each probe's pointer.
-- uses: trajectory_paths vehicle_positions
SELECT probe_id, file_id, entry_no, side, t.trip_id, points, v.direction IS NOT NULL AS running, pos, direction
FROM (SELECT DISTINCT * FROM probes) p
JOIN trajectory_paths t ON t.area_id = p.area_id AND t.trip_id = hover_trip_id
LEFT JOIN vehicle_positions v USING (probe_id, file_id, entry_no)
