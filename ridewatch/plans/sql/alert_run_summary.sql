-- Alerts, trips and per-type counts per detector run (distinct timestamp).
SELECT "timestamp" AS run_ts, CAST(count(*) AS BIGINT) AS alerts, CAST(count(DISTINCT trip_id) AS BIGINT) AS trips,
       CAST(count(*) FILTER (WHERE alert_type = 'Static GPS') AS BIGINT) AS static_gps,
       CAST(count(*) FILTER (WHERE alert_type = 'Short Trip') AS BIGINT) AS short_trip,
       CAST(count(*) FILTER (WHERE alert_type = 'Sudden Jump') AS BIGINT) AS sudden_jump
FROM trip_alerts GROUP BY "timestamp"
