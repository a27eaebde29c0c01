-- The location of every running trip at each ten-minute mark.
-- uses: active_calls stop_locations
WITH running AS (
    SELECT trip_id, probe_s, list_position([c.time_s > probe_s FOR c IN path], true) AS nth,
           path[nth - 1] AS a, path[nth] AS b
    FROM (SELECT trip_id, list(struct_pack(stop_id, time_s, lat, lon) ORDER BY seq) AS path
          FROM active_calls JOIN stop_locations USING (stop_id) GROUP BY trip_id)
    JOIN generate_series(18000, 92400, 600) marks(probe_s) ON path[1].time_s < probe_s AND probe_s < path[-1].time_s
)
SELECT trip_id, probe_s::INT AS probe_s, a.stop_id AS from_stop, b.stop_id AS to_stop,
       a.lat + (probe_s - a.time_s) / (b.time_s - a.time_s) * (b.lat - a.lat) AS lat,
       a.lon + (probe_s - a.time_s) / (b.time_s - a.time_s) * (b.lon - a.lon) AS lon
FROM running
