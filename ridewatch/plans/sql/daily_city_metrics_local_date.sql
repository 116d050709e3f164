-- Daily metrics with the start dated in its registry city's time zone (UTC if unknown).
WITH s AS (SELECT t.trip_id, t.city, t."timestamp" AS start_ts, c.time_zone FROM trip_events t
           LEFT JOIN cities c ON t.city = c.name WHERE t.event_type = 'trip_started'),
e AS (SELECT trip_id, "timestamp" AS end_ts FROM trip_events WHERE event_type = 'trip_ended' AND trip_id IS NOT NULL),
p AS (SELECT s.trip_id, s.city, e.end_ts,
             CAST(timezone(coalesce(s.time_zone, 'UTC'), s.start_ts) AS DATE) AS event_date,
             (epoch_us(e.end_ts) // 1000000) - (epoch_us(s.start_ts) // 1000000) AS duration_s
      FROM s LEFT JOIN e ON s.trip_id = e.trip_id)
SELECT city, event_date, CAST(count(trip_id) AS BIGINT) AS total_trips,
       CAST(sum(duration_s) AS DOUBLE) / CAST(60 * count(duration_s) AS DOUBLE) AS avg_trip_duration,
       CAST(count(*) FILTER (WHERE end_ts IS NULL) AS BIGINT) AS cancellations
FROM p GROUP BY city, event_date
