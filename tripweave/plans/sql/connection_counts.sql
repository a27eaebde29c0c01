-- The connections of the arrivals at each place.
-- uses: active_calls
SELECT place, count(*) AS arrivals, sum(choices)::BIGINT AS connections,
       count(*) FILTER (choices = 0) AS stranded, max(choices) AS best
FROM (
    SELECT a.place, count(d.trip_id) AS choices
    FROM (SELECT * FROM active_calls WHERE seq > 1) a
    LEFT JOIN (SELECT * FROM active_calls WHERE seq < calls) d
      ON d.place = a.place AND d.trip_id <> a.trip_id AND d.time_s >= a.time_s + 180 AND d.time_s <= a.time_s + 900
    GROUP BY a.place, a.trip_id, a.seq
)
GROUP BY place
