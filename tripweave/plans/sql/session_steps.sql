-- Each distinct probe with the one before it in its session.
SELECT probe_id, session_id, lag(probe_id) OVER (PARTITION BY session_id ORDER BY sent_at, probe_id) AS previous_id
FROM (SELECT DISTINCT * FROM probes)
