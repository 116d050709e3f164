-- Trips, cancellations and minutes driven per start driver and UTC day.
WITH s AS (SELECT id, trip_id, driver_id, city, "timestamp" AS start_ts FROM trip_events WHERE event_type = 'trip_started'),
e AS (SELECT trip_id, "timestamp" AS end_ts FROM trip_events WHERE event_type = 'trip_ended' AND trip_id IS NOT NULL),
p AS (SELECT s.trip_id, s.driver_id, s.city, s.start_ts, e.end_ts,
             DATE '1970-01-01' + CAST(epoch_us(s.start_ts) // 86400000000 AS INTEGER) AS event_date,
             (epoch_us(e.end_ts) // 1000000) - (epoch_us(s.start_ts) // 1000000) AS duration_s
      FROM s LEFT JOIN e ON s.trip_id = e.trip_id)
SELECT driver_id, event_date, CAST(count(trip_id) AS BIGINT) AS trips,
       CAST(count(*) FILTER (WHERE end_ts IS NULL) AS BIGINT) AS cancellations,
       coalesce(CAST(sum(duration_s) AS DOUBLE), 0.0) / 60 AS minutes
FROM p GROUP BY driver_id, event_date
