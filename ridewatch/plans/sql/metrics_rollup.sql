-- Metrics at the city-and-date, city, date and overall levels.
WITH s AS (SELECT id, trip_id, driver_id, city, "timestamp" AS start_ts FROM trip_events WHERE event_type = 'trip_started'),
e AS (SELECT trip_id, "timestamp" AS end_ts FROM trip_events WHERE event_type = 'trip_ended' AND trip_id IS NOT NULL),
p AS (SELECT s.trip_id, s.driver_id, s.city, s.start_ts, e.end_ts,
             DATE '1970-01-01' + CAST(epoch_us(s.start_ts) // 86400000000 AS INTEGER) AS event_date,
             (epoch_us(e.end_ts) // 1000000) - (epoch_us(s.start_ts) // 1000000) AS duration_s
      FROM s LEFT JOIN e ON s.trip_id = e.trip_id)
SELECT CASE grouping(city, event_date) WHEN 0 THEN 'city_date' WHEN 1 THEN 'city' WHEN 2 THEN 'date' ELSE 'all' END AS level,
       city, event_date, CAST(count(trip_id) AS BIGINT) AS total_trips,
       CAST(sum(duration_s) AS DOUBLE) / CAST(60 * count(duration_s) AS DOUBLE) AS avg_trip_duration,
       CAST(count(*) FILTER (WHERE end_ts IS NULL) AS BIGINT) AS cancellations
FROM p GROUP BY CUBE (city, event_date)
