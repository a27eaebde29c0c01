-- The last update issued for each call.
-- uses: stream_stop_time_updates
SELECT update_id, trip_id, stop_sequence AS number, action, stop_id, departure_time
FROM stream_stop_time_updates
WHERE valid_to IS NULL
