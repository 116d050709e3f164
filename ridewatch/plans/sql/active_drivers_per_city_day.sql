-- Distinct drivers, riders and trips starting per city and UTC day.
SELECT city, DATE '1970-01-01' + CAST(epoch_us("timestamp") // 86400000000 AS INTEGER) AS event_date,
       CAST(count(DISTINCT driver_id) AS BIGINT) AS drivers, CAST(count(DISTINCT rider_id) AS BIGINT) AS riders,
       CAST(count(DISTINCT trip_id) AS BIGINT) AS trips
FROM trip_events WHERE event_type = 'trip_started' GROUP BY 1, 2
