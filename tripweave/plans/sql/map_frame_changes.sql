-- The markers that only one of two consecutive frames has.
-- uses: vehicle_positions session_steps
WITH markers AS (
    SELECT s.probe_id, if(s.probe_id = shown_id, 'enter', 'exit') AS change,
           file_id, entry_no, session_id, trip_id, direction, pos,
           concat_ws('/', area_id, network, direction, round(pos * 1e6)::BIGINT) AS marker
    FROM (SELECT *, unnest([probe_id, previous_id]) AS shown_id FROM session_steps) s
    JOIN vehicle_positions v ON v.probe_id = shown_id
)
SELECT m.* EXCLUDE (marker)
FROM markers m ANTI JOIN markers o ON o.probe_id = m.probe_id AND o.marker = m.marker AND o.change <> m.change
