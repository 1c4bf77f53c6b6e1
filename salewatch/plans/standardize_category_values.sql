-- Every raw category spelling with its trimmed, lower-cased form and row count.
SELECT 'shop_orders.payment_method' AS source, payment_method AS raw_value, NULLIF(lower(regexp_replace(payment_method, '^\s+|\s+$', '', 'g')), '') AS clean_value, CAST(COUNT(*) AS BIGINT) AS rows FROM shop_orders GROUP BY payment_method
UNION ALL
SELECT 'shop_orders.delivery_partner' AS source, delivery_partner AS raw_value, NULLIF(lower(regexp_replace(delivery_partner, '^\s+|\s+$', '', 'g')), '') AS clean_value, CAST(COUNT(*) AS BIGINT) AS rows FROM shop_orders GROUP BY delivery_partner
UNION ALL
SELECT 'order_returns.return_reason' AS source, return_reason AS raw_value, NULLIF(lower(regexp_replace(return_reason, '^\s+|\s+$', '', 'g')), '') AS clean_value, CAST(COUNT(*) AS BIGINT) AS rows FROM order_returns GROUP BY return_reason
UNION ALL
SELECT 'shoppers.gender' AS source, gender AS raw_value, NULLIF(lower(regexp_replace(gender, '^\s+|\s+$', '', 'g')), '') AS clean_value, CAST(COUNT(*) AS BIGINT) AS rows FROM shoppers GROUP BY gender
UNION ALL
SELECT 'products.product_type' AS source, product_type AS raw_value, NULLIF(lower(regexp_replace(product_type, '^\s+|\s+$', '', 'g')), '') AS clean_value, CAST(COUNT(*) AS BIGINT) AS rows FROM products GROUP BY product_type
UNION ALL
SELECT 'products.brand' AS source, brand AS raw_value, NULLIF(lower(regexp_replace(brand, '^\s+|\s+$', '', 'g')), '') AS clean_value, CAST(COUNT(*) AS BIGINT) AS rows FROM products GROUP BY brand
