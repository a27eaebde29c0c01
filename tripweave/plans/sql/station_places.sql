-- The places of each area's station.
-- uses: station_stops stop_parents
SELECT DISTINCT area_id, coalesce(parent, stop_id) AS place FROM station_stops LEFT JOIN stop_parents USING (stop_id)
