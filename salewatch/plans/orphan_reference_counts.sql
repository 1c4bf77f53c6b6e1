-- For each foreign key, referring rows and those pointing at nothing.
SELECT 'shop_orders.customer_id' AS reference, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM shoppers t WHERE t.customer_id = x.customer_id)) AS BIGINT) AS rows_unmatched FROM shop_orders x WHERE x.customer_id IS NOT NULL
UNION ALL
SELECT 'shop_orders.product_id' AS reference, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM products t WHERE t.product_id = x.product_id)) AS BIGINT) AS rows_unmatched FROM shop_orders x WHERE x.product_id IS NOT NULL
UNION ALL
SELECT 'order_lines.order_id' AS reference, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM shop_orders t WHERE t.order_id = x.order_id)) AS BIGINT) AS rows_unmatched FROM order_lines x WHERE x.order_id IS NOT NULL
UNION ALL
SELECT 'order_lines.product_id' AS reference, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM products t WHERE t.product_id = x.product_id)) AS BIGINT) AS rows_unmatched FROM order_lines x WHERE x.product_id IS NOT NULL
UNION ALL
SELECT 'order_returns.order_id' AS reference, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM shop_orders t WHERE t.order_id = x.order_id)) AS BIGINT) AS rows_unmatched FROM order_returns x WHERE x.order_id IS NOT NULL
