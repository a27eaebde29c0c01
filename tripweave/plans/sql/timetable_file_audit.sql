-- What each published file holds.
-- uses: readable_files published_entries load_timetables locate_stops
WITH by_entry AS (
    SELECT file_id, count(entry_no) AS entries,
           count(entry_no) FILTER (coalesce(len(stops), 0) = 0) AS empty_entries,
           count(trip_id) - count(DISTINCT trip_id) AS repeated_entries
    FROM readable_files LEFT JOIN published_entries USING (file_id)
    GROUP BY file_id
), by_event AS (
    SELECT file_id, count(seq) AS stop_events, count(seq) - count(time_s) AS untimed,
           count(seq) - count(slot) AS off_axis, min(time_s) AS first_s, max(time_s) AS last_s
    FROM readable_files
    LEFT JOIN load_timetables USING (file_id)
    LEFT JOIN locate_stops USING (file_id, entry_no, seq)
    GROUP BY file_id
)
SELECT file_id, entries IS NOT NULL AS readable, by_entry.* EXCLUDE (file_id), by_event.* EXCLUDE (file_id)
FROM timetable_files LEFT JOIN by_entry USING (file_id) LEFT JOIN by_event USING (file_id)
