-- Rows read and distinct rows kept for each of the six raw tables.
SELECT 'shoppers' AS table_name, (SELECT count(*) FROM shoppers) AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM shoppers)) AS rows_written
UNION ALL
SELECT 'products', (SELECT count(*) FROM products),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM products))
UNION ALL
SELECT 'shop_orders', (SELECT count(*) FROM shop_orders),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders))
UNION ALL
SELECT 'order_lines', (SELECT count(*) FROM order_lines),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines))
UNION ALL
SELECT 'order_returns', (SELECT count(*) FROM order_returns),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM order_returns))
UNION ALL
SELECT 'calendar_days', (SELECT count(*) FROM calendar_days),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM calendar_days))
