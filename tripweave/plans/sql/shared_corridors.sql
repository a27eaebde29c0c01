-- The stretches of three places that several routes use.
-- uses: trip_calls stop_parents
WITH places AS (
    SELECT trip_id, seq, coalesce(parent, stop_id) AS place FROM trip_calls LEFT JOIN stop_parents USING (stop_id)
    QUALIFY place IS DISTINCT FROM lag(place) OVER (PARTITION BY trip_id ORDER BY seq)
), stretches AS (
    SELECT trip_id, place AS place_1, lead(place) OVER trip AS place_2, lead(place, 2) OVER trip AS place_3
    FROM places WINDOW trip AS (PARTITION BY trip_id ORDER BY seq)
)
SELECT place_1, place_2, place_3, list_sort(list(DISTINCT route_id)) AS route_ids, count(DISTINCT trip_id) AS trips
FROM stretches JOIN trips USING (trip_id)
WHERE place_3 IS NOT NULL AND route_id IS NOT NULL
GROUP BY ALL
HAVING len(route_ids) > 1
