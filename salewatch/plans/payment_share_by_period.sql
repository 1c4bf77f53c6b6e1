-- Each payment method's percent of orders within each period.
WITH g AS (SELECT CASE WHEN CAST(o.order_timestamp AS DATE) < DATE '2024-09-09' THEN 'pre' WHEN CAST(o.order_timestamp AS DATE) <= DATE '2024-09-19' THEN 'during' ELSE 'post' END AS timing, o.payment_method, COUNT(*) AS orders FROM shop_orders o GROUP BY 1, 2)
SELECT timing, payment_method, CAST(orders AS BIGINT) AS orders,
  CASE WHEN (SUM(orders) OVER (PARTITION BY timing)) = 0 THEN NULL ELSE CAST(((2 * CAST(orders AS HUGEINT) * 10000 + (SUM(orders) OVER (PARTITION BY timing))) // (2 * CAST(SUM(orders) OVER (PARTITION BY timing) AS HUGEINT))) / 100 AS DECIMAL(10,2)) END AS percentage
FROM g
