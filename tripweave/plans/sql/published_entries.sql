-- Every entry of every readable file.
-- uses: readable_files
SELECT file_id, entry_no::INT AS entry_no, area_id, network, type, e.trip_id, e.stops
FROM (SELECT * EXCLUDE (entries), unnest(entries) AS e, generate_subscripts(entries, 1) AS entry_no
      FROM readable_files)
