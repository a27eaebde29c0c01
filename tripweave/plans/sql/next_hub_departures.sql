-- The next three departures from the hub for each probe and network.
-- uses: drawn_events
WITH departures AS (
    SELECT DISTINCT e.area_id, e.network, e.time_s, e.trip_id, terminus.stop AS destination
    FROM drawn_events e JOIN areas USING (area_id) JOIN drawn_events terminus USING (file_id, entry_no)
    WHERE e.stop = hub AND e.nth < e.timed AND terminus.nth = terminus.timed
)
SELECT probe_id, network,
       row_number() OVER (PARTITION BY probe_id, network
                          ORDER BY time_s, trip_id NULLS FIRST, destination NULLS FIRST)::INT AS rank,
       trip_id, destination, time_s, time_s - probe_s AS wait_s
FROM (SELECT DISTINCT * FROM probes) JOIN departures USING (area_id)
WHERE time_s > probe_s
QUALIFY rank <= 3
