-- The entries that corrections change.
-- uses: route_timetable corrected_route_timetable
SELECT area_id, route_id, trip_id,
       CASE WHEN a.stops IS NULL THEN 'added' WHEN b.stops IS NULL THEN 'removed' ELSE 'changed' END AS change,
       a.stops AS old_stops, b.stops AS new_stops
FROM route_timetable a FULL JOIN corrected_route_timetable b USING (area_id, route_id, trip_id)
WHERE a.stops IS DISTINCT FROM b.stops
