-- Rows per exact event_type and whether it is recognised.
SELECT event_type, CAST(count(*) AS BIGINT) AS "rows",
       coalesce(event_type IN ('trip_started', 'trip_ended'), false) AS recognised
FROM trip_events GROUP BY event_type
