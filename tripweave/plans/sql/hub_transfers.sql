-- The first connection of each arrival at a hub.
-- uses: extracted_events
WITH at_hub AS (
    SELECT e.* FROM extracted_events e JOIN areas USING (area_id) WHERE stop = hub
)
SELECT a.area_id, a.network, a.trip_id, a.time_s AS arrival_s, d.trip_id AS next_trip_id,
       d.time_s AS departure_s, d.time_s - a.time_s AS wait_s
FROM (SELECT * FROM at_hub WHERE nth > 1) a
LEFT JOIN (SELECT * FROM at_hub WHERE nth < timed) d
  ON d.area_id = a.area_id AND d.network <> a.network AND d.trip_id <> a.trip_id AND d.time_s >= a.time_s + 180
QUALIFY row_number() OVER (PARTITION BY a.area_id, a.network, a.trip_id, a.time_s ORDER BY d.time_s, d.trip_id) = 1
