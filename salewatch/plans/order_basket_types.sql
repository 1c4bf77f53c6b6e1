-- Per basket: smallest product id and its sorted distinct product types.
SELECT l.order_id, MIN(l.product_id) AS product_id,
  STRING_AGG(DISTINCT p.product_type, ',' ORDER BY p.product_type) AS product_combo
FROM order_lines l LEFT JOIN products p ON l.product_id = p.product_id
GROUP BY l.order_id
ORDER BY l.order_id
