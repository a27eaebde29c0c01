-- The diagram's lines of the trips that some probe points at.
-- uses: trajectory_paths
SELECT area_id, trip_id, file_id, entry_no, side, points
FROM trajectory_paths SEMI JOIN (SELECT area_id, hover_trip_id AS trip_id FROM probes) USING (area_id, trip_id)
