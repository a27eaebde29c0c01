-- The faults in each trip's order and times.
-- uses: typed_stop_times
WITH calls AS (
    SELECT DISTINCT trip_id, stop_sequence, stop_id, arrival_time, departure_time, number, time_s,
           CASE WHEN regexp_full_match(arrival_time, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]')
                THEN split_part(arrival_time, ':', 1)::INT * 3600
                   + split_part(arrival_time, ':', 2)::INT * 60
                   + split_part(arrival_time, ':', 3)::INT
           END AS arrival_s
    FROM typed_stop_times WHERE trip_id IS NOT NULL
), faults AS (
    SELECT trip_id, 'sequence' AS kind FROM calls WHERE number IS NULL
    UNION ALL SELECT trip_id, 'repeat' FROM calls WHERE number IS NOT NULL GROUP BY trip_id, number HAVING count(*) > 1
    UNION ALL SELECT trip_id, if(departure_time IS NULL, 'missing', 'time') FROM calls WHERE time_s IS NULL
    UNION ALL SELECT trip_id, 'early' FROM calls WHERE time_s < arrival_s
    UNION ALL SELECT trip_id, 'back' FROM calls WHERE number IS NOT NULL AND time_s IS NOT NULL
              QUALIFY time_s < lag(time_s) OVER (PARTITION BY trip_id ORDER BY number, time_s)
)
SELECT trip_id,
       count(*) FILTER (kind = 'sequence') AS bad_sequences,
       count(*) FILTER (kind = 'repeat') AS repeated_sequences,
       count(*) FILTER (kind = 'missing') AS missing_times,
       count(*) FILTER (kind = 'time') AS bad_times,
       count(*) FILTER (kind = 'early') AS early_departures,
       count(*) FILTER (kind = 'back') AS backward_steps
FROM faults
GROUP BY trip_id
