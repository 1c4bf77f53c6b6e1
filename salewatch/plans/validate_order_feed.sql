-- Order-feed rows breaking each structural check.
WITH o AS (
  SELECT o.*, p.product_id IS NOT NULL AS kp, c.customer_id IS NOT NULL AS kc
  FROM shop_orders o LEFT JOIN products p ON p.product_id = o.product_id
  LEFT JOIN shoppers c ON c.customer_id = o.customer_id),
c AS (SELECT
  COUNT(*) FILTER (WHERE order_timestamp IS NULL) AS a,
  COUNT(*) FILTER (WHERE product_id IS NULL) AS b,
  COUNT(*) FILTER (WHERE product_id IS NOT NULL AND NOT kp) AS c,
  COUNT(*) FILTER (WHERE NOT kc) AS d,
  COUNT(*) FILTER (WHERE actual_delivery_timestamp IS NULL) AS e,
  COUNT(*) FILTER (WHERE actual_delivery_timestamp < order_timestamp) AS f
  FROM o),
rep AS (SELECT (SELECT COUNT(*) FROM shop_orders) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS g)
SELECT 'null_order_timestamp' AS check_name, CAST(a AS BIGINT) AS violating_rows FROM c
UNION ALL SELECT 'null_product_id', b FROM c
UNION ALL SELECT 'unknown_product', c FROM c
UNION ALL SELECT 'unknown_customer', d FROM c
UNION ALL SELECT 'undelivered', e FROM c
UNION ALL SELECT 'delivery_before_order', f FROM c
UNION ALL SELECT 'repeated_row', g FROM rep
