-- The calendar rows that have a valid date.
SELECT *
FROM (SELECT service_id, exception_type, try_strptime(date, '%Y%m%d')::DATE AS service_date
      FROM calendar_dates WHERE regexp_full_match(date, '[0-9]{8}'))
WHERE year(service_date) BETWEEN 1900 AND 2999
