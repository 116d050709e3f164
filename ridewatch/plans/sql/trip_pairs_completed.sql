-- Every start paired with every end of the same trip (exact type match).
SELECT s.trip_id, s.driver_id, s."timestamp" AS start_ts, s.lat AS start_lat, s.lon AS start_lon,
       e."timestamp" AS end_ts, e.lat AS end_lat, e.lon AS end_lon,
       (epoch_us(e."timestamp") // 1000000) - (epoch_us(s."timestamp") // 1000000) AS duration_s
FROM trip_events s
JOIN trip_events e ON s.trip_id = e.trip_id
WHERE s.event_type = 'trip_started' AND e.event_type = 'trip_ended'
