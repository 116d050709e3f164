-- All stored metrics by date then city, NULLs last.
SELECT city, event_date, total_trips, avg_trip_duration, cancellations FROM trip_metrics
ORDER BY event_date ASC NULLS LAST, city ASC NULLS LAST
