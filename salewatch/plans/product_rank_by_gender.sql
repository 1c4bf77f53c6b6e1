-- Every product name ranked by net sales within each customer gender.
WITH net AS (SELECT o.* FROM shop_orders o
  WHERE NOT EXISTS (SELECT 1 FROM order_returns r WHERE r.order_id = o.order_id)),
kn AS (SELECT o.*, p.product_type, p.brand, p.price FROM net o JOIN products p ON o.product_id = p.product_id),
s AS (SELECT c.gender, o.product_type || '-' || o.brand AS product_name, CAST(ROUND(SUM(o.price) * 0.000001, 2) AS DECIMAL(22,2)) AS total_sales
      FROM kn o LEFT JOIN shoppers c ON c.customer_id = o.customer_id GROUP BY 1, 2)
SELECT gender, product_name, total_sales,
  CAST(DENSE_RANK() OVER (PARTITION BY gender ORDER BY total_sales DESC NULLS LAST) AS INTEGER) AS rnk
FROM s
