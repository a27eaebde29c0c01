-- The most trips under way per date and operator.
-- uses: trip_spans trip_calendar trip_operators
WITH changes AS (
    SELECT service_date, agency_id, unnest([start_s, end_s]) AS time_s, unnest([1, -1]) AS change
    FROM trip_spans JOIN trip_calendar USING (trip_id) JOIN trip_operators USING (trip_id)
    WHERE agency_id IS NOT NULL AND start_s < end_s
)
SELECT * FROM (
    SELECT service_date, agency_id,
           sum(change) OVER (PARTITION BY service_date, agency_id ORDER BY time_s)::BIGINT AS peak, time_s AS peak_s
    FROM changes
)
QUALIFY row_number() OVER (PARTITION BY service_date, agency_id ORDER BY peak DESC, peak_s) = 1
