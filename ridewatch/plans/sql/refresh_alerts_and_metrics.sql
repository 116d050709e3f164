-- Rows written by the refresh: alerts and daily metrics.
WITH a AS (
WITH p AS (
  SELECT s.trip_id, s.driver_id, s.lat AS s_lat, s.lon AS s_lon, e.lat AS e_lat, e.lon AS e_lon,
         (epoch_us(e."timestamp") // 1000000) - (epoch_us(s."timestamp") // 1000000) AS dur
  FROM trip_events s JOIN trip_events e ON s.trip_id = e.trip_id
  WHERE s.event_type = 'trip_started' AND e.event_type = 'trip_ended'),
hits AS (
  SELECT trip_id, driver_id, 'Static GPS' AS alert_type, 'Started & ended same place' AS description
  FROM p WHERE s_lat = e_lat AND s_lon = e_lon
  UNION ALL
  SELECT trip_id, driver_id, 'Short Trip', '<1 min duration' FROM p WHERE dur < 60
  UNION ALL
  SELECT trip_id, driver_id, 'Sudden Jump', 'Unrealistic jump' FROM p
  WHERE abs(e_lat - s_lat) > 1 OR abs(e_lon - s_lon) > 1)
SELECT trip_id, min(driver_id) AS driver_id, alert_type, min(description) AS description,
       TIMESTAMPTZ '2026-05-03 00:00:00+00' AS "timestamp"
FROM hits GROUP BY trip_id, alert_type
), m AS (
WITH s AS (SELECT trip_id, city, "timestamp" AS start_ts FROM trip_events WHERE event_type = 'trip_started'),
e AS (SELECT trip_id, "timestamp" AS end_ts FROM trip_events WHERE event_type = 'trip_ended' AND trip_id IS NOT NULL),
p AS (SELECT s.trip_id, s.city, e.end_ts,
             DATE '1970-01-01' + CAST(epoch_us(s.start_ts) // 86400000000 AS INTEGER) AS event_date,
             (epoch_us(e.end_ts) // 1000000) - (epoch_us(s.start_ts) // 1000000) AS duration_s
      FROM s LEFT JOIN e ON s.trip_id = e.trip_id)
SELECT city, event_date, CAST(count(trip_id) AS BIGINT) AS total_trips,
       CAST(sum(duration_s) AS DOUBLE) / CAST(60 * count(duration_s) AS DOUBLE) AS avg_trip_duration,
       CAST(count(*) FILTER (WHERE end_ts IS NULL) AS BIGINT) AS cancellations
FROM p GROUP BY city, event_date
)
SELECT 'trip_alerts' AS table_name, CAST(count(*) AS BIGINT) AS "rows" FROM a
UNION ALL SELECT 'trip_metrics', CAST(count(*) AS BIGINT) FROM m
