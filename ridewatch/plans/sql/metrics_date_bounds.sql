-- First and last stored metric date.
SELECT min(event_date) AS min_date, max(event_date) AS max_date FROM trip_metrics
