-- Share of order rows returned per product type.
WITH ro AS (SELECT DISTINCT order_id FROM order_returns)
SELECT p.product_type, CAST(COUNT(*) AS BIGINT) AS orders,
  CAST(COUNT(ro.order_id) AS BIGINT) AS returned_orders,
  CASE WHEN (COUNT(*)) = 0 THEN NULL ELSE CAST(((2 * CAST(COUNT(ro.order_id) AS HUGEINT) * 10000 + (COUNT(*))) // (2 * CAST(COUNT(*) AS HUGEINT))) / 100 AS DECIMAL(10,2)) END AS return_rate_percentage
FROM shop_orders o JOIN products p ON p.product_id = o.product_id
LEFT JOIN ro ON ro.order_id = o.order_id
GROUP BY 1
