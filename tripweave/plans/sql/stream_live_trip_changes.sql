-- The trips that only one of two frames has, if they are at most half an hour apart and no probe is late.
-- uses: running_trips
WITH steps AS (
    SELECT probe_id, session_id,
           if(epoch_us(sent_at) - epoch_us(lag(sent_at) OVER visit) <= 1800000000, lag(probe_id) OVER visit, NULL)
               AS previous_id
    FROM (SELECT DISTINCT * FROM probes)
    WINDOW visit AS (PARTITION BY session_id ORDER BY sent_at, probe_id)
)
SELECT s.probe_id, area_id, trip_id, session_id, if(min(shown_id) = s.probe_id, 'enter', 'exit') AS change
FROM (SELECT *, unnest([probe_id, previous_id]) AS shown_id FROM steps) s
JOIN running_trips r ON r.probe_id = shown_id
WHERE trip_id IS NOT NULL
GROUP BY s.probe_id, area_id, trip_id, session_id
HAVING count(DISTINCT shown_id) = 1
