-- What the stream has answered once it has caught up.
-- uses: vehicle_positions
SELECT * FROM vehicle_positions
