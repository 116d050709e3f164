-- Sessions of each driver's trips, split by gaps of over 30 minutes, with time on overlapping trips counted once.
WITH s AS (SELECT trip_id, min("timestamp") AS first_start, min(driver_id) AS driver_id,
                  arg_min_null(city, ("timestamp" IS NULL, "timestamp", id)) AS city
           FROM trip_events WHERE event_type = 'trip_started' AND trip_id IS NOT NULL GROUP BY trip_id),
e AS (SELECT trip_id, min("timestamp") AS first_end
      FROM trip_events WHERE event_type = 'trip_ended' AND trip_id IS NOT NULL GROUP BY trip_id),
t AS (SELECT trip_id, driver_id, epoch_us(first_start) // 1000000 AS s,
             greatest(epoch_us(first_start) // 1000000, epoch_us(first_end) // 1000000) AS e
      FROM s JOIN e USING (trip_id)
      WHERE driver_id IS NOT NULL AND first_start IS NOT NULL AND first_end IS NOT NULL),
b AS (SELECT *, max(e) OVER (PARTITION BY driver_id ORDER BY s, e, trip_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
      FROM t),
n AS (SELECT *, sum(CASE WHEN before IS NULL OR s > before + 1800 THEN 1 ELSE 0 END)
                OVER (PARTITION BY driver_id ORDER BY s, e, trip_id) AS session FROM b)
SELECT driver_id, to_timestamp(min(s)) AS session_start, to_timestamp(max(e)) AS session_end, count(*) AS trips,
       CAST(sum(greatest(e - greatest(s, coalesce(before, s)), 0)) AS BIGINT) AS busy_s,
       CASE WHEN max(e) > min(s)
            THEN sum(greatest(e - greatest(s, coalesce(before, s)), 0)) / CAST(max(e) - min(s) AS DOUBLE) END AS utilisation
FROM n GROUP BY driver_id, session
