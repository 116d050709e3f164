-- First delivery of each distinct payload and its number of copies.
SELECT arg_min_null("partition", ("timestamp", "partition", "offset")) AS "partition",
       arg_min_null("offset", ("timestamp", "partition", "offset")) AS "offset",
       min("timestamp") AS "timestamp", CAST(count(*) AS BIGINT) AS copies
FROM ride_messages GROUP BY value
