-- Every two routes that share at least half of their places.
-- uses: stop_parents
WITH served AS (
    SELECT *, count(*) OVER (PARTITION BY route_id) AS size
    FROM (SELECT DISTINCT route_id, coalesce(parent, stop_id) AS place
          FROM trips JOIN stop_times USING (trip_id) LEFT JOIN stop_parents USING (stop_id)
          WHERE stop_id IS NOT NULL)
)
SELECT a.route_id AS route_a, b.route_id AS route_b, count(*) AS shared,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM served a JOIN served b ON a.place = b.place AND a.route_id < b.route_id
GROUP BY a.route_id, b.route_id, a.size, b.size
HAVING similarity >= 0.5
