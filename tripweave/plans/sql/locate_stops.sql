-- The slot of every published stop event in a known area.
-- uses: load_timetables
SELECT file_id, entry_no, seq, area_id, network, stop,
       CASE WHEN stop IS NOT NULL THEN list_position(if(network = 'bus', bus_axis, rail_axis), stop) - 1 END AS slot
FROM load_timetables JOIN areas USING (area_id)
WHERE network IN ('bus', 'rail')
