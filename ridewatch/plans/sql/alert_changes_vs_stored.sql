-- Current alerts against the stored ones, by trip and type.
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
  WHERE abs(e_lat - s_lat) > 1 OR abs(e_lon - s_lon) > 1),
n AS (SELECT trip_id, alert_type, min(driver_id) AS driver_id, true AS is_new FROM hits GROUP BY trip_id, alert_type),
o AS (SELECT trip_id, alert_type, min(driver_id) AS old_driver, min("timestamp") AS first_stored, max("timestamp") AS last_stored
      FROM alert_snapshot GROUP BY trip_id, alert_type)
SELECT trip_id, alert_type, CASE WHEN first_stored IS NULL THEN 'new' WHEN is_new THEN 'ongoing' ELSE 'cleared' END AS change,
       CASE WHEN is_new THEN driver_id ELSE old_driver END AS driver_id, first_stored, last_stored
FROM n FULL OUTER JOIN o USING (trip_id, alert_type)
