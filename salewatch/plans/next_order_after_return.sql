-- Each return with the customer's earliest order after it.
WITH b AS (SELECT DISTINCT order_id, customer_id FROM shop_orders),
r AS (SELECT r.return_id, b.customer_id, r.return_reason, r.returned_at FROM order_returns r JOIN b ON b.order_id = r.order_id),
n AS (
  SELECT r.return_id, MIN(o.order_timestamp) AS next_order_timestamp
  FROM r JOIN shop_orders o ON o.customer_id = r.customer_id AND o.order_timestamp > r.returned_at
  GROUP BY r.return_id)
SELECT r.*, n.next_order_timestamp, date_sub('microsecond', r.returned_at, n.next_order_timestamp) // 86400000000 AS days_to_next_order
FROM r LEFT JOIN n ON n.return_id = r.return_id
