-- Trips with more than one start or end and their pair count.
SELECT trip_id, CAST(starts AS BIGINT) AS starts, CAST(ends AS BIGINT) AS ends, CAST(starts * ends AS BIGINT) AS pairs FROM (
  SELECT trip_id, count(*) FILTER (WHERE event_type = 'trip_started') AS starts,
         count(*) FILTER (WHERE event_type = 'trip_ended') AS ends
  FROM trip_events WHERE trip_id IS NOT NULL GROUP BY trip_id)
WHERE starts > 1 OR ends > 1
