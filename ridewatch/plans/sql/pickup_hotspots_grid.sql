-- The ten busiest 0.01-degree pickup cells per city.
WITH c AS (SELECT city, CAST(floor(lat * 100) AS BIGINT) AS cell_lat, CAST(floor(lon * 100) AS BIGINT) AS cell_lon,
                  CAST(count(*) AS BIGINT) AS starts
           FROM trip_events WHERE event_type = 'trip_started' AND city IS NOT NULL
             AND lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)
           GROUP BY 1, 2, 3),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY city ORDER BY starts DESC, cell_lat, cell_lon) AS INTEGER) AS rank FROM c)
SELECT city, rank, cell_lat, cell_lon, starts FROM r WHERE rank <= 10
