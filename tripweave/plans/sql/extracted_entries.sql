-- The entries of every bus and rail timetable.
-- uses: resolve_stops
SELECT area_id, network, selection, trip_id,
       list({'stop': stop, 'time': departure_time}
            ORDER BY CASE WHEN regexp_full_match(stop_sequence, '[0-9]{1,9}') THEN stop_sequence::INT END NULLS FIRST,
                     departure_time NULLS FIRST, stop_id) AS stops
FROM resolve_stops
GROUP BY ALL
