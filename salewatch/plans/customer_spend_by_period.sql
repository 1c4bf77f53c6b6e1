-- Per customer and period: order rows, unreturned rows and their sales value.
WITH ro AS (SELECT DISTINCT order_id FROM order_returns)
SELECT o.customer_id, CASE WHEN CAST(o.order_timestamp AS DATE) < DATE '2024-09-09' THEN 'pre' WHEN CAST(o.order_timestamp AS DATE) <= DATE '2024-09-19' THEN 'during' ELSE 'post' END AS timing, CAST(COUNT(*) AS BIGINT) AS orders,
  CAST(COUNT(*) FILTER (WHERE ro.order_id IS NULL) AS BIGINT) AS net_orders,
  CAST(COALESCE(SUM(CASE WHEN ro.order_id IS NULL THEN p.price END), 0) AS DECIMAL(22,2)) AS net_sales
FROM shop_orders o LEFT JOIN ro ON ro.order_id = o.order_id
LEFT JOIN products p ON p.product_id = o.product_id
GROUP BY 1, 2
