-- Distinct alert types among the 500 newest alerts.
SELECT DISTINCT alert_type FROM (
  SELECT alert_type FROM trip_alerts ORDER BY "timestamp" DESC NULLS FIRST, trip_id, alert_type LIMIT 500)
WHERE alert_type IS NOT NULL ORDER BY alert_type
