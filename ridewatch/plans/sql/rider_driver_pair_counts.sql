-- Rider and driver pairs sharing at least three distinct trips.
SELECT rider_id, driver_id, CAST(count(DISTINCT trip_id) AS BIGINT) AS trips,
       min("timestamp") AS first_start, max("timestamp") AS last_start
FROM trip_events WHERE event_type = 'trip_started' AND trip_id IS NOT NULL AND rider_id IS NOT NULL AND driver_id IS NOT NULL
GROUP BY rider_id, driver_id HAVING count(DISTINCT trip_id) >= 3
