-- One stored alert per trip and type: earliest timestamp, then smallest id.
SELECT id, trip_id, driver_id, alert_type, description, "timestamp" FROM (
  SELECT *, row_number() OVER (PARTITION BY trip_id, alert_type ORDER BY "timestamp", id) AS rn
  FROM trip_alerts) WHERE rn = 1
