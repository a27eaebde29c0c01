-- Each distinct raw call with the first check that it fails.
-- uses: typed_stop_times
WITH checked AS (
    SELECT *, CASE WHEN trip_id IS NULL OR stop_id IS NULL THEN 'missing_id'
                   WHEN seq IS NULL THEN 'bad_sequence'
                   WHEN departure_time IS NOT NULL AND time_s IS NULL THEN 'bad_time'
                   WHEN NOT EXISTS (FROM trips WHERE trips.trip_id = raw.trip_id) THEN 'unknown_trip'
                   WHEN NOT EXISTS (FROM stops WHERE stops.stop_id = raw.stop_id) THEN 'unknown_stop'
              END AS fault
    FROM (SELECT trip_id, stop_sequence, stop_id, departure_time, number AS seq, time_s, count(*) AS copies
          FROM typed_stop_times GROUP BY ALL) raw
)
SELECT * EXCLUDE (fault),
       coalesce(fault, if(count(*) OVER (PARTITION BY trip_id, seq, fault) > 1, 'conflict', 'ok')) AS status
FROM checked
