-- Baskets holding each unordered pair of different product types.
WITH t AS (
  SELECT DISTINCT l.order_id, p.product_type FROM order_lines l JOIN products p ON p.product_id = l.product_id
  WHERE p.product_type IS NOT NULL)
SELECT a.product_type AS type_a, b.product_type AS type_b, CAST(COUNT(*) AS BIGINT) AS baskets
FROM t a JOIN t b ON a.order_id = b.order_id AND a.product_type < b.product_type
GROUP BY 1, 2
