-- The published entries that have stops.
-- uses: published_entries
SELECT * FROM published_entries WHERE len(stops) > 0
