-- Trailing seven-day trips, cancellations and rate per city.
WITH d AS (WITH s AS (SELECT trip_id, city, "timestamp" AS start_ts FROM trip_events WHERE event_type = 'trip_started'),
e AS (SELECT trip_id, "timestamp" AS end_ts FROM trip_events WHERE event_type = 'trip_ended' AND trip_id IS NOT NULL),
p AS (SELECT s.trip_id, s.city, e.end_ts,
             DATE '1970-01-01' + CAST(epoch_us(s.start_ts) // 86400000000 AS INTEGER) AS event_date,
             (epoch_us(e.end_ts) // 1000000) - (epoch_us(s.start_ts) // 1000000) AS duration_s
      FROM s LEFT JOIN e ON s.trip_id = e.trip_id)
SELECT city, event_date, CAST(count(trip_id) AS BIGINT) AS total_trips,
       CAST(sum(duration_s) AS DOUBLE) / CAST(60 * count(duration_s) AS DOUBLE) AS avg_trip_duration,
       CAST(count(*) FILTER (WHERE end_ts IS NULL) AS BIGINT) AS cancellations
FROM p GROUP BY city, event_date),
r AS (SELECT a.city, a.event_date, sum(b.total_trips) AS t, sum(b.cancellations) AS c
      FROM d a JOIN d b ON a.city = b.city AND b.event_date BETWEEN a.event_date - 6 AND a.event_date
      WHERE a.city IS NOT NULL AND a.event_date IS NOT NULL
      GROUP BY a.city, a.event_date)
SELECT city, event_date, CAST(t AS BIGINT) AS trips_7d, CAST(c AS BIGINT) AS cancellations_7d,
       CASE WHEN t = 0 THEN NULL ELSE CAST(c AS DOUBLE) / CAST(t AS DOUBLE) END AS rate_7d FROM r
