-- The entries of the bus timetables.
-- uses: extracted_entries
SELECT DISTINCT e.area_id, route_id, trip_id, type, stops
FROM extracted_entries e JOIN area_routes r ON e.area_id = r.area_id AND selection = route_id
WHERE network = 'bus'
