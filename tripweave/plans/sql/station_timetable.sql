-- The entries of the rail timetables.
-- uses: extracted_entries
SELECT area_id, trip_id, stops FROM extracted_entries WHERE network = 'rail'
