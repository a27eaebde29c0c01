-- What the stream has stored once it has caught up.
-- uses: route_timetable
SELECT * FROM route_timetable
