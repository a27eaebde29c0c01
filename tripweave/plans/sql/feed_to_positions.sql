-- The positions of extracted entries at every ten-minute mark.
-- uses: extracted_events
WITH entries AS (
    SELECT area_id, network, selection, trip_id,
           if(network = 'bus', if(origin = hub, 'E', 'W'), if(origin = rail_origin, 'S', 'N')) AS direction,
           list(time_s ORDER BY seq) AS t,
           list(list_position(if(network = 'bus', bus_axis, rail_axis), stop) - 1 ORDER BY seq) AS x
    FROM extracted_events JOIN areas USING (area_id)
    GROUP BY ALL
), running AS (
    SELECT *, list_position([time_s > probe_s FOR time_s IN t], true) AS b
    FROM entries JOIN generate_series(18000, 92400, 600) marks(probe_s) ON t[1] < probe_s AND probe_s < t[-1]
)
SELECT area_id, network, selection, trip_id, probe_s::INT AS probe_s, direction,
       x[b - 1] + (probe_s - t[b - 1]) / (t[b] - t[b - 1]) * (x[b] - x[b - 1]) AS pos
FROM running
