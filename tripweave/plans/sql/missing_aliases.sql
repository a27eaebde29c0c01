-- The unlisted stop ids that are named like a listed one within 300 metres.
-- uses: trips_on_routes station_trips first_aliases stop_locations
WITH known AS MATERIALIZED (
    SELECT stop_id, lat, lon, regexp_replace(lower(nfc_normalize(min(stop_name))), '[^\pL\p{Nd}]', '', 'g') AS key
    FROM stops JOIN stop_locations USING (stop_id)
    GROUP BY stop_id, lat, lon
    HAVING key <> ''
), unlisted AS MATERIALIZED (
    SELECT area_id, network, stop_id, count(*) AS calls
    FROM (SELECT area_id, 'bus' AS network, trip_id FROM trips_on_routes
          UNION ALL SELECT area_id, 'rail', trip_id FROM station_trips)
    JOIN stop_times USING (trip_id)
    ANTI JOIN first_aliases USING (area_id, network, stop_id)
    GROUP BY ALL
)
SELECT area_id, network, a.stop_id, b.stop, b.stop_id AS like_stop_id,
       2 * 6371000 * asin(least(1, sqrt(
           pow(sin(radians(b.lat - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS distance_m,
       calls
FROM (SELECT * FROM unlisted JOIN known USING (stop_id)) a
JOIN (SELECT * FROM first_aliases JOIN known USING (stop_id)) b USING (area_id, network, key)
WHERE distance_m <= 300
QUALIFY row_number() OVER (PARTITION BY area_id, network, a.stop_id ORDER BY distance_m, b.stop_id) = 1
