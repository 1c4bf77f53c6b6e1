-- One row per return request, flagged by whether its order is in the order feed.
SELECT r.return_id, r.order_id, r.return_reason, r.returned_at,
       r.order_id IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL) AS known_order
FROM order_returns r
QUALIFY row_number() OVER (PARTITION BY r.return_id ORDER BY r.returned_at DESC NULLS FIRST) = 1
