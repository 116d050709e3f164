-- Each trip as its start event and its end event.
SELECT 'trip_started' AS event_type, trip_id, rider_id, driver_id, city, start_ts AS "timestamp",
       start_loc.lat AS lat, start_loc.lon AS lon FROM trip_requests
UNION ALL
SELECT 'trip_ended', trip_id, rider_id, driver_id, city, end_ts, end_loc.lat, end_loc.lon FROM trip_requests
