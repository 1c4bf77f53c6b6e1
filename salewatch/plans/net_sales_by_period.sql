-- Exact net sales (orders never returned) per sale period.
WITH net AS (SELECT o.* FROM shop_orders o
  WHERE NOT EXISTS (SELECT 1 FROM order_returns r WHERE r.order_id = o.order_id))
SELECT CASE WHEN CAST(o.order_timestamp AS DATE) < DATE '2024-09-09' THEN 'pre' WHEN CAST(o.order_timestamp AS DATE) <= DATE '2024-09-19' THEN 'during' ELSE 'post' END AS timing, CAST(SUM(p.price) AS DECIMAL(22,2)) AS total_sales
FROM net o LEFT JOIN products p ON o.product_id = p.product_id
GROUP BY 1
