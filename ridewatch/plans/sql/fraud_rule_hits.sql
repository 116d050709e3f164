-- Pairs each rule fires on, before one-per-trip reduction; always three rows.
WITH p AS (
  SELECT s.lat AS s_lat, s.lon AS s_lon, e.lat AS e_lat, e.lon AS e_lon,
         (epoch_us(e."timestamp") // 1000000) - (epoch_us(s."timestamp") // 1000000) AS dur
  FROM trip_events s JOIN trip_events e ON s.trip_id = e.trip_id
  WHERE s.event_type = 'trip_started' AND e.event_type = 'trip_ended'),
c AS (SELECT count(*) FILTER (WHERE s_lat = e_lat AND s_lon = e_lon) AS st,
             count(*) FILTER (WHERE dur < 60) AS sh,
             count(*) FILTER (WHERE abs(e_lat - s_lat) > 1 OR abs(e_lon - s_lon) > 1) AS ju FROM p)
SELECT 'Static GPS' AS alert_type, CAST(st AS BIGINT) AS hits FROM c
UNION ALL SELECT 'Short Trip', CAST(sh AS BIGINT) FROM c
UNION ALL SELECT 'Sudden Jump', CAST(ju AS BIGINT) FROM c
