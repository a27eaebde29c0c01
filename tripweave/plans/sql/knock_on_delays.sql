-- Each block's delays before and after the corrections, worked out trip by trip.
-- uses: typed_stop_times latest_updates services_on
WITH RECURSIVE editions AS (
    SELECT false AS is_new, trip_id, number, stop_id, time_s FROM typed_stop_times
    UNION ALL
    SELECT true, trip_id, number, stop_id, time_s FROM typed_stop_times ANTI JOIN latest_updates USING (trip_id, number)
    UNION ALL
    SELECT true, trip_id, number, stop_id, epoch(departure_time::INTERVAL)::INT FROM latest_updates
    WHERE action = 'upsert' AND regexp_full_match(departure_time, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]')
), spans AS (
    SELECT is_new, trip_id, first(time_s ORDER BY number, time_s) AS start_s,
           greatest(last(time_s ORDER BY number, time_s) - start_s, 0) AS duration_s
    FROM editions WHERE COLUMNS(*) IS NOT NULL GROUP BY is_new, trip_id
), duties AS (
    SELECT *, row_number() OVER (PARTITION BY is_new, block_id ORDER BY start_s, trip_id)::INT AS position
    FROM (SELECT DISTINCT block_id, trip_id FROM trips JOIN services_on USING (service_id) WHERE block_id IS NOT NULL)
    JOIN spans USING (trip_id)
), driven AS (
    SELECT *, 0::BIGINT AS delay_s, trip_id AS punctual FROM duties WHERE position = 1
    UNION ALL
    SELECT own.*, greatest(last.start_s + last.delay_s + last.duration_s - own.start_s, 0) AS late_s,
           if(late_s > 0, last.punctual, own.trip_id)
    FROM driven last
    JOIN duties own ON (own.is_new, own.block_id, own.position) = (last.is_new, last.block_id, last.position + 1)
)
SELECT block_id, trip_id, position, start_s, delay_s, if(delay_s > 0, punctual, NULL) AS cause_trip_id, old_delay_s
FROM driven
LEFT JOIN (SELECT block_id, trip_id, delay_s AS old_delay_s FROM driven WHERE NOT is_new) USING (block_id, trip_id)
WHERE is_new
