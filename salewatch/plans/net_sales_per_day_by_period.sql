-- Net sales per period and per active net-sales day, in millions.
WITH net AS (SELECT o.* FROM shop_orders o
  WHERE NOT EXISTS (SELECT 1 FROM order_returns r WHERE r.order_id = o.order_id)),
g AS (
  SELECT CASE WHEN CAST(o.order_timestamp AS DATE) < DATE '2024-09-09' THEN 'pre' WHEN CAST(o.order_timestamp AS DATE) <= DATE '2024-09-19' THEN 'during' ELSE 'post' END AS timing, SUM(p.price) AS s, COUNT(DISTINCT CAST(o.order_timestamp AS DATE)) AS d
  FROM net o LEFT JOIN products p ON o.product_id = p.product_id GROUP BY 1)
SELECT timing, CAST(ROUND(s * 0.000001, 2) AS DECIMAL(22,2)) AS total_sales_millions,
  CASE WHEN (d * 100000000) = 0 OR (d * 100000000) IS NULL THEN NULL ELSE CAST((SIGN(CAST(s * 100 AS HUGEINT)) * ((2 * ABS(CAST(CAST(s * 100 AS HUGEINT) AS HUGEINT)) * 100 + (d * 100000000)) // (2 * CAST(d * 100000000 AS HUGEINT)))) / 100 AS DECIMAL(22,2)) END AS sales_per_day_millions
FROM g
