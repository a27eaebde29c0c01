-- Each operator's ten stops with the most calls.
-- uses: trip_calls trip_calendar trip_operators
SELECT agency_id, row_number() OVER (PARTITION BY agency_id ORDER BY count(*) DESC, stop_id)::INT AS rank,
       stop_id, count(*) AS calls
FROM trip_calls JOIN trip_calendar USING (trip_id) JOIN trip_operators USING (trip_id)
WHERE agency_id IS NOT NULL
GROUP BY agency_id, stop_id
QUALIFY rank <= 10
