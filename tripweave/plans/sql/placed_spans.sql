-- Where and when each trip of the default date starts and ends.
-- uses: active_calls
SELECT trip_id, arg_min(place, seq) AS origin, arg_max(place, seq) AS destination,
       arg_min(time_s, seq) AS start_s, arg_max(time_s, seq) AS end_s
FROM active_calls
GROUP BY trip_id
