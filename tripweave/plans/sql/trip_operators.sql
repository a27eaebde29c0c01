-- Each trip's operator and mode, by its smallest route.
SELECT trip_id, min(agency_id) AS agency_id, min(route_type) AS route_type
FROM (SELECT trip_id, min(route_id) AS route_id FROM trips GROUP BY trip_id) LEFT JOIN routes USING (route_id)
GROUP BY trip_id
