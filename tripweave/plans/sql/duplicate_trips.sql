-- Each trip's smallest twin.
-- uses: trip_calls trip_calendar
WITH runs AS MATERIALIZED (
    SELECT trip_id, run, dates
    FROM (SELECT trip_id, list((stop_id, time_s) ORDER BY seq) AS run FROM trip_calls GROUP BY trip_id)
    JOIN (SELECT trip_id, list(service_date) AS dates FROM trip_calendar GROUP BY trip_id) USING (trip_id)
    WHERE len(run) > 1
)
SELECT a.trip_id, b.trip_id AS duplicate_of, len(list_intersect(a.dates, b.dates)) AS shared_dates
FROM runs a JOIN runs b ON a.run = b.run AND b.trip_id < a.trip_id
WHERE shared_dates > 0
QUALIFY row_number() OVER (PARTITION BY a.trip_id ORDER BY b.trip_id) = 1
