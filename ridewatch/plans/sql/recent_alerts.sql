-- The 500 newest stored alerts with UTC wall-clock time.
SELECT timezone('UTC', "timestamp") AS ts, trip_id, driver_id, alert_type, description FROM trip_alerts
ORDER BY "timestamp" DESC NULLS FIRST, trip_id ASC, alert_type ASC LIMIT 500
