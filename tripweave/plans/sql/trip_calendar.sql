-- Every date's trips.
-- uses: dated_services
SELECT service_date, trip_id, min(route_id) AS route_id
FROM trips JOIN dated_services USING (service_id)
WHERE trip_id IS NOT NULL
GROUP BY ALL
