-- The first stored copy of each event.
SELECT * FROM trip_events WHERE id IN (
  SELECT min(id) FROM trip_events GROUP BY event_type, trip_id, rider_id, driver_id, city, "timestamp", lat, lon)
