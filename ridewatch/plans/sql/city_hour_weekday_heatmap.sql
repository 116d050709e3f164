-- Trip starts per city, ISO weekday and UTC hour.
SELECT city, CAST(isodow(DATE '1970-01-01' + CAST(epoch_us("timestamp") // 86400000000 AS INTEGER)) AS INTEGER) AS weekday,
       CAST((epoch_us("timestamp") // 3600000000) % 24 AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS starts
FROM trip_events WHERE event_type = 'trip_started' AND "timestamp" IS NOT NULL GROUP BY 1, 2, 3
