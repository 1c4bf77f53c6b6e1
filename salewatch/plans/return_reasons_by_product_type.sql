WITH pairs AS (
  SELECT product_type, return_reason
  FROM order_returns JOIN shop_orders USING (order_id) JOIN products USING (product_id)
)
SELECT product_type, return_reason, count(*) AS return_orders,
       CAST(round(100 * count(*)::DECIMAL(20,8) / sum(count(*)) OVER (PARTITION BY product_type), 2) AS DECIMAL(10,2)) AS percentage
FROM pairs GROUP BY product_type, return_reason
