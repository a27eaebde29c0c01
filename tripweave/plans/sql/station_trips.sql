-- The default date's trips through each area's station.
-- uses: calls_at active_trips
SELECT DISTINCT area_id, trip_id FROM calls_at JOIN active_trips USING (trip_id)
