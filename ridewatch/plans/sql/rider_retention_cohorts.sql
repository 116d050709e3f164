-- Per week of first start, the riders and how many of them start a trip in each later week.
WITH w AS (SELECT DISTINCT rider_id, date_trunc('week', "timestamp" AT TIME ZONE 'UTC')::DATE AS week
           FROM trip_events WHERE event_type = 'trip_started' AND rider_id IS NOT NULL AND "timestamp" IS NOT NULL),
f AS (SELECT rider_id, min(week) AS cohort FROM w GROUP BY rider_id),
n AS (SELECT cohort, count(*) AS riders FROM f GROUP BY cohort)
SELECT cohort AS cohort_week, CAST((week - cohort) // 7 AS INTEGER) AS week_offset, any_value(riders) AS riders,
       count(*) AS active_riders, count(*) / CAST(any_value(riders) AS DOUBLE) AS retention
FROM w JOIN f USING (rider_id) JOIN n USING (cohort) GROUP BY cohort, week
