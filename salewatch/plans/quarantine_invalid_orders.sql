-- Order-feed rows that cannot be attributed, with the checks they break in order.
WITH o AS (
  SELECT o.order_id, o.customer_id, o.product_id, o.order_timestamp,
    list_filter([
      CASE WHEN o.order_timestamp IS NULL THEN 'null_order_timestamp' END,
      CASE WHEN o.product_id IS NULL THEN 'null_product_id' END,
      CASE WHEN o.product_id IS NOT NULL AND p.product_id IS NULL THEN 'unknown_product' END,
      CASE WHEN c.customer_id IS NULL THEN 'unknown_customer' END], lambda x: x IS NOT NULL) AS reasons
  FROM shop_orders o LEFT JOIN products p ON p.product_id = o.product_id
  LEFT JOIN shoppers c ON c.customer_id = o.customer_id)
SELECT order_id, customer_id, product_id, order_timestamp, reasons FROM o WHERE len(reasons) > 0
