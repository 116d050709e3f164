-- Pairs of completed trips of one driver that share some seconds.
WITH s AS (SELECT trip_id, min("timestamp") AS first_start, min(driver_id) AS driver_id,
                  arg_min_null(city, ("timestamp" IS NULL, "timestamp", id)) AS city
           FROM trip_events WHERE event_type = 'trip_started' AND trip_id IS NOT NULL GROUP BY trip_id),
e AS (SELECT trip_id, min("timestamp") AS first_end
      FROM trip_events WHERE event_type = 'trip_ended' AND trip_id IS NOT NULL GROUP BY trip_id),
t AS (SELECT trip_id, driver_id, epoch_us(first_start) // 1000000 AS s, epoch_us(first_end) // 1000000 AS e
      FROM s JOIN e USING (trip_id) WHERE driver_id IS NOT NULL AND first_start IS NOT NULL AND first_end IS NOT NULL)
SELECT a.driver_id, a.trip_id AS trip_a, b.trip_id AS trip_b, least(a.e, b.e) - greatest(a.s, b.s) AS overlap_s
FROM t a JOIN t b ON a.driver_id = b.driver_id AND a.trip_id < b.trip_id
WHERE least(a.e, b.e) > greatest(a.s, b.s)
