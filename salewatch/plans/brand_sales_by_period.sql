-- Net orders and net sales per brand in each sale period.
WITH net AS (SELECT o.* FROM shop_orders o
  WHERE NOT EXISTS (SELECT 1 FROM order_returns r WHERE r.order_id = o.order_id)),
kn AS (SELECT o.*, p.product_type, p.brand, p.price FROM net o JOIN products p ON o.product_id = p.product_id)
SELECT CASE WHEN CAST(o.order_timestamp AS DATE) < DATE '2024-09-09' THEN 'pre' WHEN CAST(o.order_timestamp AS DATE) <= DATE '2024-09-19' THEN 'during' ELSE 'post' END AS timing, o.brand, CAST(COUNT(*) AS BIGINT) AS net_orders,
  CAST(SUM(o.price) AS DECIMAL(22,2)) AS total_sales
FROM kn o GROUP BY 1, 2
