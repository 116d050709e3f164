-- One alert per trip and fired rule, with the smallest driver of the firing starts.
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
