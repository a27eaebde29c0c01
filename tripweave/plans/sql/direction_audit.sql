-- The published entries whose heading differs from their direction.
-- uses: drawn_events
SELECT file_id, entry_no, trip_id, direction,
       CASE WHEN last_slot > first_slot THEN if(network = 'rail', 'N', 'E')
            WHEN last_slot < first_slot THEN if(network = 'rail', 'S', 'W')
       END AS heading,
       first_slot, last_slot
FROM (SELECT file_id, entry_no, trip_id, network, direction,
             arg_min(slot, seq) AS first_slot, arg_max(slot, seq) AS last_slot
      FROM drawn_events WHERE slot IS NOT NULL GROUP BY ALL)
WHERE heading <> direction
