-- The stops of each area's station.
SELECT DISTINCT * FROM (SELECT area_id, unnest(station_stop_ids) AS stop_id FROM areas) WHERE stop_id IS NOT NULL
