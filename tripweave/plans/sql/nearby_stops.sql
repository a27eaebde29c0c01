-- Every two stops within 200 metres; no such pair is 0.002 degrees of latitude apart.
-- uses: stop_locations
SELECT a.stop_id AS stop_a, b.stop_id AS stop_b,
       2 * 6371000 * asin(least(1, sqrt(
           pow(sin(radians(b.lat - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS distance_m
FROM stop_locations a JOIN stop_locations b ON b.lat > a.lat - 0.002 AND b.lat < a.lat + 0.002
WHERE least(stop_a, stop_b) <> stop_b AND distance_m <= 200
