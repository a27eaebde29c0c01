-- The trips of the default date.
-- uses: services_on
SELECT DISTINCT trip_id, route_id, service_id FROM trips JOIN services_on USING (service_id)
WHERE trip_id IS NOT NULL
