-- The stop times at each area's station.
-- uses: station_stops
SELECT area_id, trip_id, stop_sequence, stop_id, departure_time FROM stop_times JOIN station_stops USING (stop_id)
