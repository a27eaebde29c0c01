-- The earliest arrival at the centre for each train departure.
-- uses: extracted_events
WITH legs AS (
    SELECT area_id, network, trip_id, a.stop AS origin, a.time_s AS depart_s, b.time_s AS end_s
    FROM extracted_events a
    JOIN extracted_events b USING (area_id, network, selection, trip_id)
    JOIN areas USING (area_id)
    WHERE a.seq < b.seq AND a.time_s <= b.time_s
      AND if(network = 'rail', a.stop <> hub AND b.stop = hub, a.stop = hub AND b.stop = centre_stop)
)
SELECT train.area_id, train.origin, train.trip_id, train.depart_s, min(train.end_s) AS hub_s,
       min(bus.end_s) AS arrive_s, min(bus.end_s - train.depart_s) AS duration_s
FROM (SELECT * FROM legs WHERE network = 'rail') train
LEFT JOIN (SELECT * FROM legs WHERE network = 'bus') bus
  ON bus.area_id = train.area_id AND bus.depart_s >= train.end_s + 180
GROUP BY ALL
