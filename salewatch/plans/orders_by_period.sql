-- Orders, active days and orders per active day in each sale period.
WITH o AS (SELECT CASE WHEN CAST(o.order_timestamp AS DATE) < DATE '2024-09-09' THEN 'pre' WHEN CAST(o.order_timestamp AS DATE) <= DATE '2024-09-19' THEN 'during' ELSE 'post' END AS timing, CAST(o.order_timestamp AS DATE) AS d FROM shop_orders o),
g AS (SELECT timing, COUNT(DISTINCT d) AS days_count, COUNT(*) AS total_orders FROM o GROUP BY timing)
SELECT timing, CAST(days_count AS BIGINT) AS days_count, CAST(total_orders AS BIGINT) AS total_orders,
  CASE WHEN (days_count) = 0 OR (days_count) IS NULL THEN NULL ELSE CAST(SIGN(total_orders) * ((2 * ABS(CAST(total_orders AS HUGEINT)) * 1 + (days_count)) // (2 * CAST(days_count AS HUGEINT))) AS BIGINT) END AS avg_orders_per_day
FROM g
