-- Share of order rows returned per sale period.
WITH ro AS (SELECT DISTINCT order_id FROM order_returns)
SELECT CASE WHEN CAST(o.order_timestamp AS DATE) < DATE '2024-09-09' THEN 'pre' WHEN CAST(o.order_timestamp AS DATE) <= DATE '2024-09-19' THEN 'during' ELSE 'post' END AS timing, CAST(COUNT(*) AS BIGINT) AS orders,
  CAST(COUNT(ro.order_id) AS BIGINT) AS returned_orders,
  CASE WHEN (COUNT(*)) = 0 THEN NULL ELSE CAST(((2 * CAST(COUNT(ro.order_id) AS HUGEINT) * 10000 + (COUNT(*))) // (2 * CAST(COUNT(*) AS HUGEINT))) / 100 AS DECIMAL(10,2)) END AS return_rate_percentage
FROM shop_orders o LEFT JOIN ro ON ro.order_id = o.order_id
GROUP BY 1
