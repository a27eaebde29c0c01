-- Each route's trips under way at every ten-minute mark.
-- uses: trip_spans active_route_trips
SELECT route_id, mark::INT AS probe_s, strftime(TIMESTAMP '2000-01-01' + to_seconds(mark), '%H:%M') AS label,
       count(*) AS running
FROM trip_spans
JOIN active_route_trips USING (trip_id)
JOIN generate_series(18000, 92400, 600) marks(mark) ON start_s < mark AND mark < end_s
GROUP BY ALL
