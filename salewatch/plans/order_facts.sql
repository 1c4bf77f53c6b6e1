-- One enriched row per order.
WITH od AS (SELECT DISTINCT * FROM shop_orders),
rc AS (SELECT order_id, COUNT(*) AS n FROM order_returns GROUP BY 1),
fs AS (SELECT customer_id, MIN(order_timestamp) AS first_ts FROM shop_orders GROUP BY 1)
SELECT o.order_id, o.customer_id, o.order_timestamp, CASE WHEN CAST(o.order_timestamp AS DATE) < DATE '2024-09-09' THEN 'pre' WHEN CAST(o.order_timestamp AS DATE) <= DATE '2024-09-19' THEN 'during' ELSE 'post' END AS timing, p.product_type || '-' || p.brand AS product_name, p.price,
  CAST(COALESCE(rc.n, 0) AS BIGINT) AS return_count, COALESCE(rc.n, 0) > 0 AS is_returned,
  o.actual_delivery_timestamp > o.expected_delivery_timestamp AS is_late, date_sub('day', o.expected_delivery_timestamp, o.actual_delivery_timestamp) AS delay_days,
  CASE WHEN o.order_timestamp = fs.first_ts THEN 'new_customer'
       WHEN o.order_timestamp > fs.first_ts THEN 'repeat_customer' END AS customer_type
FROM od o LEFT JOIN products p ON p.product_id = o.product_id
LEFT JOIN rc ON rc.order_id = o.order_id
LEFT JOIN fs ON fs.customer_id = o.customer_id
