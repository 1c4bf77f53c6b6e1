-- Returned value and gross sales in millions per period, and their percent; one pair per return.
WITH pairs AS (
  SELECT o.order_timestamp, o.product_id, r.order_id AS returned_order
  FROM shop_orders o LEFT JOIN order_returns r ON o.order_id = r.order_id),
g AS (
  SELECT CASE WHEN CAST(o.order_timestamp AS DATE) < DATE '2024-09-09' THEN 'pre' WHEN CAST(o.order_timestamp AS DATE) <= DATE '2024-09-19' THEN 'during' ELSE 'post' END AS timing,
    COALESCE(SUM(CASE WHEN o.returned_order IS NOT NULL THEN p.price END), 0) AS r,
    SUM(p.price) AS g
  FROM pairs o LEFT JOIN products p ON o.product_id = p.product_id GROUP BY 1)
SELECT timing, CAST(ROUND(r * 0.000001, 2) AS DECIMAL(22,2)) AS return_products_amount, CAST(ROUND(g * 0.000001, 2) AS DECIMAL(22,2)) AS total_sales,
  CASE WHEN g IS NULL OR g = 0 THEN NULL ELSE CASE WHEN (CAST(g * 100 AS HUGEINT)) = 0 THEN NULL ELSE CAST(((2 * CAST(CAST(r * 100 AS HUGEINT) AS HUGEINT) * 10000 + (CAST(g * 100 AS HUGEINT))) // (2 * CAST(CAST(g * 100 AS HUGEINT) AS HUGEINT))) / 100 AS DECIMAL(10,2)) END END AS return_amount_percentage
FROM g
