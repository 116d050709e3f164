-- Missing offset ranges between present offsets per topic partition.
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM ride_messages),
n AS (SELECT topic, "partition", "offset", lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt FROM o)
SELECT topic, "partition", "offset" + 1 AS first_missing, nxt - 1 AS last_missing, nxt - "offset" - 1 AS missing
FROM n WHERE nxt > "offset" + 1
