-- Runs, calls and vehicle time with subtotals.
-- uses: trip_spans trip_calendar trip_operators
SELECT (3 - grouping(day) - grouping(agency) - grouping(mode))::INT AS level,
       coalesce(day, 'all') AS date, coalesce(agency, 'all') AS agency_id, coalesce(mode, 'all') AS route_type,
       count(*) AS runs, sum(calls)::BIGINT AS calls, sum(greatest(duration_s, 0))::BIGINT AS vehicle_s
FROM (SELECT strftime(service_date, '%Y%m%d') AS day, coalesce(agency_id, 'unknown') AS agency,
             coalesce(route_type, 'unknown') AS mode, calls, duration_s
      FROM trip_spans JOIN trip_calendar USING (trip_id) JOIN trip_operators USING (trip_id))
GROUP BY ROLLUP (day, agency, mode)
HAVING runs > 0
