-- Data-quality counts per UTC event date.
WITH g AS (SELECT event_type, trip_id, rider_id, driver_id, city, "timestamp", lat, lon, count(*) AS n
           FROM trip_events GROUP BY ALL)
SELECT DATE '1970-01-01' + CAST(epoch_us("timestamp") // 86400000000 AS INTEGER) AS event_date,
       CAST(sum(n) AS BIGINT) AS "rows",
       CAST(coalesce(sum(n) FILTER (WHERE NOT coalesce(event_type IN ('trip_started', 'trip_ended'), false)), 0) AS BIGINT) AS unknown_type,
       CAST(coalesce(sum(n) FILTER (WHERE trip_id IS NULL), 0) AS BIGINT) AS null_trip_id,
       CAST(coalesce(sum(n) FILTER (WHERE city IS NULL), 0) AS BIGINT) AS null_city,
       CAST(coalesce(sum(n) FILTER (WHERE lat IS NULL OR lon IS NULL OR isnan(lat) OR isnan(lon)
                               OR lat < -90 OR lat > 90 OR lon < -180 OR lon > 180), 0) AS BIGINT) AS bad_position,
       CAST(sum(n) - count(*) AS BIGINT) AS repeated
FROM g GROUP BY 1
