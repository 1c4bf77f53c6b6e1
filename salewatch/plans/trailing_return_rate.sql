-- Return rate of each product type over the last seven days.
WITH o AS (
  SELECT DISTINCT s.order_id, p.product_type, CAST(s.order_timestamp AS DATE) AS placed
  FROM shop_orders s JOIN products p ON p.product_id = s.product_id WHERE s.order_timestamp IS NOT NULL),
f AS (SELECT *, order_id IN (SELECT order_id FROM order_returns) AS returned FROM o),
d AS (SELECT CAST(UNNEST(generate_series(MIN(placed), MAX(placed), INTERVAL 1 DAY)) AS DATE) AS day FROM o),
w AS (
  SELECT f.product_type, d.day, COUNT(*) AS orders, COUNT(*) FILTER (WHERE f.returned) AS returned_orders
  FROM d JOIN f ON f.placed BETWEEN d.day - 6 AND d.day GROUP BY 1, 2)
SELECT *, CAST(((2 * returned_orders * 10000 + orders) // (2 * orders)) * 0.01 AS DECIMAL(10,2)) AS return_rate_percentage FROM w
