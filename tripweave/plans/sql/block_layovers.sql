-- The wait between consecutive trips of a block.
-- uses: placed_spans services_on
SELECT block_id, trip_id, lead(trip_id) OVER duty AS next_trip_id, lead(start_s) OVER duty - end_s AS layover_s,
       CASE WHEN layover_s < 0 THEN 'overlap'
            WHEN lead(origin) OVER duty <> destination THEN 'elsewhere'
            ELSE 'ok'
       END AS status
FROM (SELECT DISTINCT block_id, trip_id FROM trips JOIN services_on USING (service_id) WHERE block_id IS NOT NULL)
JOIN placed_spans USING (trip_id)
WINDOW duty AS (PARTITION BY block_id ORDER BY start_s, trip_id)
QUALIFY next_trip_id IS NOT NULL
