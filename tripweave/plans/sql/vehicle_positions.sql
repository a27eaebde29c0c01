-- Each running entry's position, between the first stop timed after the probe and the stop before.
-- uses: running_trips drawn_events
WITH next_stops AS (
    SELECT probe_id, probe_s, file_id, entry_no, min(nth) AS nth
    FROM running_trips
    JOIN (SELECT DISTINCT probe_id, probe_s FROM probes) USING (probe_id)
    JOIN drawn_events USING (file_id, entry_no)
    WHERE time_s > probe_s
    GROUP BY ALL
)
SELECT probe_id, b.file_id, b.entry_no, b.area_id, b.network, b.type, b.trip_id, b.direction,
       a.slot + (probe_s - a.time_s) / (b.time_s - a.time_s) * (b.slot - a.slot) AS pos
FROM next_stops
JOIN drawn_events b USING (file_id, entry_no, nth)
JOIN drawn_events a ON a.file_id = b.file_id AND a.entry_no = b.entry_no AND a.nth = b.nth - 1
