-- The shift of each bus route that gives most connections with the trains at its hub.
-- uses: extracted_events
WITH shifted AS (
    SELECT e.*, shift_s::INT AS shift_s, time_s + if(network = 'bus', shift_s, 0) AS at_s
    FROM extracted_events e JOIN areas USING (area_id), generate_series(-900, 900, 60) shifts(shift_s)
    WHERE stop = hub AND timed > 1
), trials AS (
    SELECT DISTINCT area_id, selection AS route_id, shift_s FROM shifted WHERE network = 'bus'
), involved AS (
    SELECT * FROM trials JOIN shifted USING (area_id, shift_s) WHERE network = 'rail' OR selection = route_id
), waits AS (
    SELECT area_id, route_id, shift_s, min(d.at_s - a.at_s) AS wait_s
    FROM involved a JOIN involved d USING (area_id, route_id, shift_s)
    WHERE a.nth > 1 AND d.nth < d.timed AND d.network <> a.network AND d.trip_id <> a.trip_id
      AND d.at_s - a.at_s BETWEEN 180 AND 900
    GROUP BY area_id, route_id, shift_s, a.network, a.trip_id, a.time_s
), totals AS (
    SELECT area_id, route_id, shift_s, count(wait_s) AS connections, coalesce(sum(wait_s), 0)::BIGINT AS wait_s
    FROM trials LEFT JOIN waits USING (area_id, route_id, shift_s)
    GROUP BY ALL
)
SELECT t.*, unmoved.connections AS connections_now, unmoved.wait_s AS wait_now_s
FROM totals t JOIN totals unmoved USING (area_id, route_id)
WHERE unmoved.shift_s = 0
QUALIFY row_number() OVER (
    PARTITION BY area_id, route_id ORDER BY t.connections DESC, t.wait_s, abs(t.shift_s), t.shift_s
) = 1
