-- Distinct stored cities in code point order.
SELECT DISTINCT city FROM trip_metrics WHERE city IS NOT NULL ORDER BY city
