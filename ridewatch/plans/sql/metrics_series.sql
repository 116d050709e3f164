-- The time series over the filtered metrics, one point per stored row.
SELECT event_date, total_trips, avg_trip_duration, cancellations FROM trip_metrics WHERE event_date IS NOT NULL
