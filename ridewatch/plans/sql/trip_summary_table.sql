-- One row per trip: status, first start and end, driver, city, duration and row counts.
WITH s AS (SELECT trip_id, min("timestamp") AS first_start, min(driver_id) AS sd,
                  arg_min_null(city, ("timestamp" IS NULL, "timestamp", id)) AS city, count(*) AS start_rows
           FROM trip_events WHERE event_type = 'trip_started' AND trip_id IS NOT NULL GROUP BY trip_id),
e AS (SELECT trip_id, min("timestamp") AS first_end, min(driver_id) AS ed, count(*) AS end_rows
      FROM trip_events WHERE event_type = 'trip_ended' AND trip_id IS NOT NULL GROUP BY trip_id)
SELECT coalesce(s.trip_id, e.trip_id) AS trip_id,
       CASE WHEN s.trip_id IS NOT NULL AND e.trip_id IS NOT NULL THEN 'completed'
            WHEN s.trip_id IS NOT NULL THEN 'open' ELSE 'orphan' END AS status,
       CASE WHEN s.trip_id IS NOT NULL THEN s.sd ELSE e.ed END AS driver_id, s.city, s.first_start, e.first_end,
       (epoch_us(e.first_end) // 1000000) - (epoch_us(s.first_start) // 1000000) AS duration_s,
       CAST(coalesce(s.start_rows, 0) AS BIGINT) AS start_rows, CAST(coalesce(e.end_rows, 0) AS BIGINT) AS end_rows
FROM s FULL OUTER JOIN e ON s.trip_id = e.trip_id
