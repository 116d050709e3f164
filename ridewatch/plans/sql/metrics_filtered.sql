-- Stored metrics within the full stored date range, all cities.
SELECT city, event_date, total_trips, avg_trip_duration, cancellations FROM trip_metrics
WHERE event_date IS NOT NULL
