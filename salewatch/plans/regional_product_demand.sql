-- Orders per region and product name, with the busiest day.
WITH o AS (SELECT DISTINCT order_id, product_id, pincode, CAST(order_timestamp AS DATE) AS day FROM shop_orders),
d AS (
  SELECT a.region, p.product_type || '-' || p.brand AS product_name, o.day, COUNT(*) AS n
  FROM o JOIN products p ON p.product_id = o.product_id LEFT JOIN postal_areas a ON a.pincode = o.pincode
  GROUP BY ALL)
SELECT region, product_name, CAST(SUM(n) AS BIGINT) AS orders,
  FIRST(day ORDER BY n DESC, day) FILTER (WHERE day IS NOT NULL) AS peak_day, MAX(n) FILTER (WHERE day IS NOT NULL) AS peak_day_orders
FROM d GROUP BY region, product_name
