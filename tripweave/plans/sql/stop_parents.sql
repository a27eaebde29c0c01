-- Each stop's smallest parent station.
SELECT stop_id, min(parent_station) AS parent FROM stops GROUP BY stop_id
