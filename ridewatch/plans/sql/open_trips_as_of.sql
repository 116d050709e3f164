-- Trips open at the latest stored event time.
WITH a AS (SELECT max("timestamp") AS as_of FROM trip_events),
s AS (SELECT t.* FROM trip_events t, a WHERE t.event_type = 'trip_started' AND t.trip_id IS NOT NULL AND t."timestamp" <= a.as_of),
g AS (SELECT trip_id, min("timestamp") AS first_start, min(driver_id) AS driver_id,
             arg_min_null(city, ("timestamp", id)) AS city FROM s GROUP BY trip_id)
SELECT g.trip_id, g.driver_id, g.city, g.first_start,
       CAST(floor((epoch_us(a.as_of) - epoch_us(g.first_start)) / 60000000) AS BIGINT) AS open_minutes
FROM g, a
WHERE NOT EXISTS (SELECT 1 FROM trip_events e WHERE e.event_type = 'trip_ended' AND e.trip_id = g.trip_id
                  AND e."timestamp" <= a.as_of)
