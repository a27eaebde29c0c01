-- The trips that only one of two consecutive frames has.
-- uses: running_trips session_steps
SELECT s.probe_id, area_id, trip_id, session_id, if(min(shown_id) = s.probe_id, 'enter', 'exit') AS change
FROM (SELECT *, unnest([probe_id, previous_id]) AS shown_id FROM session_steps) s
JOIN running_trips r ON r.probe_id = shown_id
WHERE trip_id IS NOT NULL
GROUP BY s.probe_id, area_id, trip_id, session_id
HAVING count(DISTINCT shown_id) = 1
