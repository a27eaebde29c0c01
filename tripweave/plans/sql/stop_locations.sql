-- Each stop's smallest valid location.
SELECT stop_id, lat, lon
FROM (
    SELECT stop_id, try_cast(stop_lat AS DOUBLE) AS lat, try_cast(stop_lon AS DOUBLE) AS lon
    FROM stops
    WHERE regexp_full_match(stop_lat, '-?[0-9]+(\.[0-9]+)?') AND regexp_full_match(stop_lon, '-?[0-9]+(\.[0-9]+)?')
)
WHERE stop_id IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180 AND NOT (lat = 0 AND lon = 0)
QUALIFY row_number() OVER (PARTITION BY stop_id ORDER BY lat, lon) = 1
