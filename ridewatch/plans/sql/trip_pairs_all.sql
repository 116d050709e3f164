-- Every start with each end of its trip, or alone when it has none.
WITH s AS (SELECT trip_id, city, "timestamp" AS start_ts FROM trip_events WHERE event_type = 'trip_started'),
e AS (SELECT trip_id, "timestamp" AS end_ts FROM trip_events WHERE event_type = 'trip_ended' AND trip_id IS NOT NULL)
SELECT s.trip_id, s.city, s.start_ts, e.end_ts, e.trip_id IS NOT NULL AS has_end,
       DATE '1970-01-01' + CAST(epoch_us(s.start_ts) // 86400000000 AS INTEGER) AS event_date,
       CAST((epoch_us(e.end_ts) // 1000000) - (epoch_us(s.start_ts) // 1000000) AS DOUBLE) / 60 AS duration_min
FROM s LEFT JOIN e ON s.trip_id = e.trip_id
