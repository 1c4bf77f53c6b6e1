-- The order table after the whole feed: per order_id, its row with the greatest loaded_at.
SELECT order_id, customer_id, product_id, order_timestamp, expected_delivery_timestamp,
       actual_delivery_timestamp, payment_method, delivery_partner, pincode, loaded_at
FROM shop_orders
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1
