-- Per city and start date, the most trips in progress at once and the first instant at which that holds.
WITH s AS (SELECT trip_id, min("timestamp") AS first_start, min(driver_id) AS driver_id,
                  arg_min_null(city, ("timestamp" IS NULL, "timestamp", id)) AS city
           FROM trip_events WHERE event_type = 'trip_started' AND trip_id IS NOT NULL GROUP BY trip_id),
e AS (SELECT trip_id, min("timestamp") AS first_end
      FROM trip_events WHERE event_type = 'trip_ended' AND trip_id IS NOT NULL GROUP BY trip_id),
t AS (SELECT city, epoch_us(first_start) AS s, epoch_us(first_end) AS e FROM s JOIN e USING (trip_id) WHERE first_end > first_start),
d AS (SELECT DISTINCT city, s // 86400000000 AS day FROM t),
i AS (SELECT city, day, day * 86400000000 AS instant FROM d UNION SELECT city, s // 86400000000, s FROM t),
c AS (SELECT i.city, i.day, i.instant, count(*) AS trips
      FROM i JOIN t ON i.city IS NOT DISTINCT FROM t.city AND t.s <= i.instant AND t.e > i.instant GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY city, day ORDER BY trips DESC, instant) AS rank FROM c)
SELECT city, DATE '1970-01-01' + CAST(day AS INTEGER) AS event_date, trips AS peak, make_timestamptz(instant) AS peak_at
FROM r WHERE rank = 1
