-- End rows whose trip never started.
SELECT id, trip_id, driver_id, city, "timestamp" FROM trip_events e
WHERE event_type = 'trip_ended' AND trip_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM trip_events s WHERE s.event_type = 'trip_started' AND s.trip_id = e.trip_id)
