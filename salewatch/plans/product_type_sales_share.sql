-- Net sales per product type and its percent of all net sales.
WITH net AS (SELECT o.* FROM shop_orders o
  WHERE NOT EXISTS (SELECT 1 FROM order_returns r WHERE r.order_id = o.order_id)),
kn AS (SELECT o.*, p.product_type, p.brand, p.price FROM net o JOIN products p ON o.product_id = p.product_id),
s AS (SELECT o.product_type, SUM(o.price) AS total_sales FROM kn o GROUP BY 1),
t AS (SELECT SUM(total_sales) AS g FROM s)
SELECT product_type, CAST(total_sales AS DECIMAL(22,2)) AS total_sales,
  CASE WHEN g IS NULL OR g = 0 OR total_sales IS NULL THEN NULL
       ELSE CASE WHEN (CAST(g * 100 AS HUGEINT)) = 0 THEN NULL ELSE CAST(((2 * CAST(CAST(total_sales * 100 AS HUGEINT) AS HUGEINT) * 10000 + (CAST(g * 100 AS HUGEINT))) // (2 * CAST(CAST(g * 100 AS HUGEINT) AS HUGEINT))) / 100 AS DECIMAL(10,2)) END END AS percentage
FROM s, t
