-- Every version of each corrected call.
SELECT update_id, trip_id, number AS stop_sequence, action,
       if(action = 'upsert', stop_id, NULL) AS stop_id,
       if(action = 'upsert', departure_time, NULL) AS departure_time,
       issued_at AS valid_from,
       lead(issued_at) OVER (PARTITION BY trip_id, number ORDER BY issued_at, update_id) AS valid_to,
       valid_to IS NULL AND action = 'upsert' AS is_current
FROM (SELECT DISTINCT *, CASE WHEN regexp_full_match(stop_sequence, '[0-9]{1,9}') THEN stop_sequence::INT END AS number
      FROM stop_time_updates)
WHERE action IN ('upsert', 'delete') AND trip_id IS NOT NULL AND number IS NOT NULL
