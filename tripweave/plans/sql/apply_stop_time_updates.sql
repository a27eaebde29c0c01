-- One row per call after all corrections.
-- uses: typed_stop_times latest_updates
SELECT trip_id, number AS stop_sequence, stop_id, departure_time, update_id FROM latest_updates WHERE action = 'upsert'
UNION ALL
SELECT trip_id, number, stop_id, departure_time, NULL
FROM typed_stop_times ANTI JOIN latest_updates USING (trip_id, number)
WHERE trip_id IS NOT NULL AND number IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY trip_id, number ORDER BY departure_time NULLS FIRST, stop_id NULLS FIRST) = 1
