-- The calls between the two midnights of the default date.
-- uses: trip_calls trip_calendar
SELECT service_date, trip_id, number AS stop_sequence, time_s, stop_id,
       strftime(service_date + to_seconds(time_s), '%H:%M:%S') AS clock
FROM trip_calls JOIN trip_calendar USING (trip_id)
WHERE (service_date + to_seconds(time_s))::DATE = DATE '2016-12-01'
