-- Completed trips and alerted trips by type per city and day of the earliest start.
WITH a AS (WITH p AS (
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
FROM hits GROUP BY trip_id, alert_type),
s AS (SELECT trip_id, min(driver_id) AS driver_id,
                  arg_min_null(city, ("timestamp" IS NULL, "timestamp", id)) AS city,
                  arg_min_null("timestamp", ("timestamp" IS NULL, "timestamp", id)) AS first_ts
           FROM trip_events WHERE event_type = 'trip_started' AND trip_id IS NOT NULL GROUP BY trip_id),
ct AS (SELECT * FROM s WHERE EXISTS (SELECT 1 FROM trip_events e WHERE e.event_type = 'trip_ended' AND e.trip_id = s.trip_id)),
x AS (SELECT ct.city, DATE '1970-01-01' + CAST(epoch_us(ct.first_ts) // 86400000000 AS INTEGER) AS event_date,
             EXISTS (SELECT 1 FROM a WHERE a.trip_id = ct.trip_id AND a.alert_type = 'Static GPS') AS st,
             EXISTS (SELECT 1 FROM a WHERE a.trip_id = ct.trip_id AND a.alert_type = 'Short Trip') AS sh,
             EXISTS (SELECT 1 FROM a WHERE a.trip_id = ct.trip_id AND a.alert_type = 'Sudden Jump') AS ju
      FROM ct)
SELECT city, event_date, CAST(count(*) AS BIGINT) AS completed_trips,
       CAST(count(*) FILTER (WHERE st) AS BIGINT) AS static_gps,
       CAST(count(*) FILTER (WHERE sh) AS BIGINT) AS short_trip,
       CAST(count(*) FILTER (WHERE ju) AS BIGINT) AS sudden_jump,
       CAST(count(*) FILTER (WHERE st OR sh OR ju) AS BIGINT) AS alerted_trips
FROM x GROUP BY city, event_date
