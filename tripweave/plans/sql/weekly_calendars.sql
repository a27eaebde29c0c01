-- Each service's dates as a weekly pattern with exceptions.
-- uses: dated_services
WITH services AS (
    SELECT service_id, list_sort(list(DISTINCT service_date)) AS dates
    FROM dated_services WHERE service_id IS NOT NULL GROUP BY service_id
), days AS (
    SELECT service_id, dates, day, list_contains(dates, day) AS runs,
           avg(runs::INT) OVER (PARTITION BY service_id, isodow(day)) > 0.5 AS usual
    FROM (SELECT *, unnest(generate_series(dates[1], dates[-1], INTERVAL 1 DAY))::DATE AS day FROM services)
), patterns AS (
    SELECT service_id, dates, list(isodow(day)) FILTER (usual) AS usual_days,
           list(day ORDER BY day) FILTER (runs AND NOT usual) AS added,
           list(day ORDER BY day) FILTER (usual AND NOT runs) AS removed
    FROM days GROUP BY ALL
)
SELECT service_id, dates[1] AS start_date, dates[-1] AS end_date,
       array_to_string([if(list_contains(usual_days, weekday), '1', '0') FOR weekday IN range(1, 8)], '') AS weekdays,
       coalesce(added, []) AS added, coalesce(removed, []) AS removed,
       min(service_id) OVER (PARTITION BY dates) AS same_as
FROM patterns
