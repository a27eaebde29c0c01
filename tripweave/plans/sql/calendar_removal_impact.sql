-- The listed trips whose services were all removed.
-- uses: dated_services
SELECT service_date, route_id, count(DISTINCT trip_id) AS listed_trips,
       count(DISTINCT trip_id) FILTER (removals = 0) AS running_trips,
       listed_trips - running_trips AS removed_trips
FROM trips
JOIN (SELECT service_id, service_date, count(*) FILTER (exception_type = '2') AS removals
      FROM dated_services GROUP BY ALL) USING (service_id)
WHERE route_id IS NOT NULL
GROUP BY service_date, route_id
HAVING removed_trips > 0
