-- Customers acquired per period and how many ordered again later.
WITH c AS (
  SELECT customer_id, MIN(order_timestamp) AS first_ts, MAX(order_timestamp) AS last_ts
  FROM shop_orders WHERE order_timestamp IS NOT NULL GROUP BY 1),
g AS (SELECT CASE WHEN CAST(first_ts AS DATE) < DATE '2024-09-09' THEN 'pre' WHEN CAST(first_ts AS DATE) <= DATE '2024-09-19' THEN 'during' ELSE 'post' END AS first_timing, COUNT(*) AS n, COUNT(*) FILTER (WHERE last_ts > first_ts) AS k
      FROM c GROUP BY 1)
SELECT first_timing, CAST(n AS BIGINT) AS new_customers, CAST(k AS BIGINT) AS retained_customers,
  CASE WHEN (n) = 0 THEN NULL ELSE CAST(((2 * CAST(k AS HUGEINT) * 10000 + (n)) // (2 * CAST(n AS HUGEINT))) / 100 AS DECIMAL(10,2)) END AS retention_percentage
FROM g
