-- The size of every date's route timetables.
-- uses: dated_services first_aliases
SELECT service_date, area_id, route_id, count(DISTINCT trip_id) AS entries, count(*) AS stop_events
FROM (SELECT DISTINCT service_date, area_id, route_id, trip_id
      FROM trips JOIN dated_services USING (service_id) JOIN area_routes USING (route_id))
JOIN stop_times USING (trip_id)
JOIN first_aliases USING (area_id, stop_id)
WHERE network = 'bus'
GROUP BY ALL
