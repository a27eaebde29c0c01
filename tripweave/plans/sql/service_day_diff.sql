-- Each route's trips compared with those a week earlier.
-- uses: dated_services
WITH runs AS (
    SELECT DISTINCT service_date, route_id, trip_id FROM trips JOIN dated_services USING (service_id)
    WHERE route_id IS NOT NULL AND trip_id IS NOT NULL
)
SELECT service_date, route_id,
       count(*) FILTER (earlier.trip_id IS NULL) AS added,
       count(*) FILTER (later.trip_id IS NULL) AS dropped,
       count(*) FILTER (earlier.trip_id = later.trip_id) AS kept
FROM runs later
FULL JOIN (SELECT * REPLACE (service_date + 7 AS service_date) FROM runs) earlier
     USING (service_date, route_id, trip_id)
WHERE service_date IN (SELECT service_date FROM dated_services INTERSECT SELECT service_date + 7 FROM dated_services)
GROUP BY ALL
HAVING added + dropped > 0
