-- The departures of a fresh extraction compared with the published ones.
-- uses: extracted_events load_timetables
SELECT area_id, network, stop,
       count(*) FILTER (fresh.time_s = published.time_s) AS kept,
       count(*) FILTER (published.time_s IS NULL) AS added,
       count(*) FILTER (fresh.time_s IS NULL) AS dropped
FROM (SELECT DISTINCT area_id, network, stop, time_s FROM extracted_events) fresh
FULL JOIN (SELECT DISTINCT area_id, network, stop, time_s FROM load_timetables
           WHERE network IN ('bus', 'rail') AND stop IS NOT NULL AND time_s IS NOT NULL) published
     USING (area_id, network, stop, time_s)
GROUP BY ALL
