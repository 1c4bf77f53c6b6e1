-- Net orders and net sales per five-band age group and gender of the buyer.
WITH net AS (SELECT o.* FROM shop_orders o
  WHERE NOT EXISTS (SELECT 1 FROM order_returns r WHERE r.order_id = o.order_id)),
kn AS (SELECT o.*, p.product_type, p.brand, p.price FROM net o JOIN products p ON o.product_id = p.product_id)
SELECT CASE WHEN c.age BETWEEN 18 AND 30 THEN '18-30' WHEN c.age BETWEEN 31 AND 40 THEN '31-40' WHEN c.age BETWEEN 41 AND 50 THEN '41-50' WHEN c.age BETWEEN 51 AND 60 THEN '51-60' ELSE '60+' END AS age_group, c.gender, CAST(COUNT(*) AS BIGINT) AS net_orders,
  CAST(COALESCE(SUM(o.price), 0) AS DECIMAL(22,2)) AS net_sales
FROM kn o LEFT JOIN shoppers c ON c.customer_id = o.customer_id GROUP BY 1, 2
