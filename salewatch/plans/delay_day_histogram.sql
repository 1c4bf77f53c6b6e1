-- Percent of late orders by whole days late.
WITH g AS (
  SELECT date_sub('day', o.expected_delivery_timestamp, o.actual_delivery_timestamp) AS day_delay, COUNT(*) AS n
  FROM shop_orders o WHERE o.actual_delivery_timestamp > o.expected_delivery_timestamp GROUP BY 1),
t AS (SELECT SUM(n) AS total FROM g)
SELECT CAST(day_delay AS BIGINT) AS day_delay,
  CAST((2 * n * 100 + total) // (2 * total) AS BIGINT) AS percentage
FROM g, t
ORDER BY day_delay
