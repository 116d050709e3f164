-- Totals for the latest stored date; trip-weighted mean rounded half to even.
WITH f AS (SELECT * FROM trip_metrics WHERE event_date IS NOT NULL),
l AS (SELECT * FROM f WHERE event_date = (SELECT max(event_date) FROM f))
SELECT event_date, CAST(sum(total_trips) AS BIGINT) AS total_trips,
       CASE WHEN sum(total_trips) = 0 THEN 0.0
            ELSE round_even(coalesce(sum(avg_trip_duration * total_trips), 0.0) / sum(total_trips) * 100, 0) / 100 END
         AS avg_trip_duration,
       CAST(sum(cancellations) AS BIGINT) AS cancellations
FROM l GROUP BY event_date
