-- Per customer: first order time, its period, orders at that instant and all orders.
WITH o AS (SELECT * FROM shop_orders WHERE order_timestamp IS NOT NULL),
fs AS (SELECT customer_id, MIN(order_timestamp) AS first_ts, COUNT(DISTINCT order_id) AS total FROM o GROUP BY 1),
fo AS (SELECT o.customer_id, COUNT(DISTINCT o.order_id) AS n FROM o
       JOIN fs ON o.customer_id = fs.customer_id AND o.order_timestamp = fs.first_ts GROUP BY 1)
SELECT fs.customer_id, fs.first_ts AS first_order_timestamp, CASE WHEN CAST(fs.first_ts AS DATE) < DATE '2024-09-09' THEN 'pre' WHEN CAST(fs.first_ts AS DATE) <= DATE '2024-09-19' THEN 'during' ELSE 'post' END AS first_timing,
  CAST(fo.n AS BIGINT) AS first_orders, CAST(fs.total AS BIGINT) AS total_orders
FROM fs JOIN fo ON fo.customer_id = fs.customer_id
