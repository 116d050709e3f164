-- Groups of stored events equal in every column but id.
SELECT min(id) AS min_id, event_type, trip_id, rider_id, driver_id, city, "timestamp", lat, lon,
       CAST(count(*) AS BIGINT) AS copies
FROM trip_events GROUP BY event_type, trip_id, rider_id, driver_id, city, "timestamp", lat, lon
HAVING count(*) >= 2
