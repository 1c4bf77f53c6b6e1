-- Scores from 1 to 5 on recency, order count and spending: five times the share of customers not ahead, rounded up.
WITH o AS (SELECT DISTINCT order_id, customer_id, product_id, order_timestamp FROM shop_orders),
c AS (
  SELECT o.customer_id, CAST(MAX(o.order_timestamp) AS DATE) AS last_order_date,
    COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM order_returns r WHERE r.order_id = o.order_id)) AS net_orders,
    CAST(COALESCE(SUM(p.price) FILTER (WHERE NOT EXISTS (SELECT 1 FROM order_returns r WHERE r.order_id = o.order_id)), 0)
         AS DECIMAL(22,2)) AS net_sales
  FROM o LEFT JOIN products p ON p.product_id = o.product_id
  GROUP BY o.customer_id)
SELECT *,
  CAST(CEIL(5 * CUME_DIST() OVER (ORDER BY last_order_date NULLS FIRST) - 1e-9) AS INTEGER) AS recency_score,
  CAST(CEIL(5 * CUME_DIST() OVER (ORDER BY net_orders) - 1e-9) AS INTEGER) AS order_score,
  CAST(CEIL(5 * CUME_DIST() OVER (ORDER BY net_sales) - 1e-9) AS INTEGER) AS sales_score
FROM c
