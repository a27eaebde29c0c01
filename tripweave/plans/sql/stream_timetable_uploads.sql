-- The entries of the newest readable file of each area and line.
-- uses: readable_files published_entries
SELECT * EXCLUDE (stops), coalesce(len(stops), 0)::INT AS stop_events
FROM published_entries
WHERE file_id IN (SELECT max(file_id) FROM readable_files GROUP BY area_id, network, type)
