SELECT payment_method, count(*) AS net_orders,
       CAST(coalesce(sum(price), 0) AS DECIMAL(22,2)) AS net_sales,
       CAST(round(sum(CAST(price AS DECIMAL(28,8))) / nullif(count(price), 0), 2) AS DECIMAL(22,2)) AS mean_order_value
FROM shop_orders LEFT JOIN products USING (product_id)
WHERE order_id NOT IN (SELECT order_id FROM order_returns)
GROUP BY payment_method
