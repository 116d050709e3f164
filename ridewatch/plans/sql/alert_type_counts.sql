-- Listed alerts in total and per type, largest first.
WITH r AS (SELECT alert_type FROM trip_alerts ORDER BY "timestamp" DESC NULLS FIRST, trip_id, alert_type LIMIT 500)
SELECT level, alert_type, alerts FROM (
  SELECT 'total' AS level, CAST(NULL AS VARCHAR) AS alert_type, CAST(count(*) AS BIGINT) AS alerts, 0 AS k FROM r
  UNION ALL
  SELECT 'type', alert_type, CAST(count(*) AS BIGINT), 1 FROM r GROUP BY alert_type)
ORDER BY k, alerts DESC, alert_type ASC NULLS FIRST
