-- The newest-500 listing with no type selected (all types kept), in listing order.
SELECT * FROM (
  SELECT timezone('UTC', "timestamp") AS ts, trip_id, driver_id, alert_type, description FROM trip_alerts
  ORDER BY "timestamp" DESC NULLS FIRST, trip_id ASC, alert_type ASC LIMIT 500)
ORDER BY ts DESC NULLS FIRST, trip_id, alert_type
