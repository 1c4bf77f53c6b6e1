-- Orders, active days and net sales inside the default sale window.
WITH ro AS (SELECT DISTINCT order_id FROM order_returns)
SELECT 'sale' AS campaign_name,
  CAST(COUNT(*) FILTER (WHERE CAST(o.order_timestamp AS DATE) BETWEEN DATE '2024-09-09' AND DATE '2024-09-19') AS BIGINT) AS orders,
  CAST(COUNT(DISTINCT CASE WHEN CAST(o.order_timestamp AS DATE) BETWEEN DATE '2024-09-09' AND DATE '2024-09-19' THEN CAST(o.order_timestamp AS DATE) END) AS BIGINT) AS days_count,
  CAST(COALESCE(SUM(CASE WHEN CAST(o.order_timestamp AS DATE) BETWEEN DATE '2024-09-09' AND DATE '2024-09-19' AND ro.order_id IS NULL THEN p.price END), 0) AS DECIMAL(22,2)) AS net_sales
FROM shop_orders o LEFT JOIN ro ON ro.order_id = o.order_id
LEFT JOIN products p ON p.product_id = o.product_id
