-- Full hour-of-day order profile per period.
WITH g AS (SELECT CASE WHEN CAST(o.order_timestamp AS DATE) < DATE '2024-09-09' THEN 'pre' WHEN CAST(o.order_timestamp AS DATE) <= DATE '2024-09-19' THEN 'during' ELSE 'post' END AS timing, CAST(HOUR(o.order_timestamp) AS INTEGER) AS hour_no, COUNT(*) AS total_orders
           FROM shop_orders o GROUP BY 1, 2)
SELECT timing, hour_no, CAST(total_orders AS BIGINT) AS total_orders,
  CASE WHEN (SUM(total_orders) OVER (PARTITION BY timing)) = 0 THEN NULL ELSE CAST(((2 * CAST(total_orders AS HUGEINT) * 10000 + (SUM(total_orders) OVER (PARTITION BY timing))) // (2 * CAST(SUM(total_orders) OVER (PARTITION BY timing) AS HUGEINT))) / 100 AS DECIMAL(10,2)) END AS percentage
FROM g
