-- What viewers ask for, by area, date and hour.
SELECT area_id, make_timestamp(epoch_us(sent_at))::DATE AS sent_date, floor(probe_s / 3600)::INT AS service_hour,
       count(*) AS requests, count(DISTINCT session_id) AS sessions, count(hover_trip_id) AS hovers
FROM (SELECT DISTINCT * FROM probes WHERE probe_s BETWEEN 18000 AND 92700 AND NOT isnan(probe_s))
GROUP BY ALL
