-- The services listed for the default date.
SELECT DISTINCT service_id FROM calendar_dates WHERE date = '20161201' AND service_id IS NOT NULL
