-- Every stored event exactly once.
SELECT * FROM trip_events
