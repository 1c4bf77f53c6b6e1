-- Every combination of product names that at least 0.1% of baskets hold, with each member's confidence and lift.
WITH RECURSIVE named AS (
  SELECT DISTINCT l.order_id, p.product_type || '-' || p.brand AS item
  FROM order_lines l JOIN products p ON p.product_id = l.product_id
  WHERE p.product_type IS NOT NULL AND p.brand IS NOT NULL),
total AS (SELECT COUNT(DISTINCT order_id) AS n FROM named),
often AS (SELECT item, COUNT(*) AS held FROM named GROUP BY item HAVING COUNT(*) * 1000 >= (SELECT n FROM total)),
shelf AS (SELECT order_id, item FROM named WHERE item IN (SELECT item FROM often)),
combos AS (
  SELECT order_id, [item] AS items, item AS latest FROM shelf
  UNION ALL
  SELECT c.order_id, list_append(c.items, s.item), s.item
  FROM combos c JOIN shelf s ON s.order_id = c.order_id AND s.item > c.latest),
frequent AS (SELECT items, COUNT(*) AS held FROM combos GROUP BY items HAVING COUNT(*) * 1000 >= (SELECT n FROM total)),
rules AS (
  SELECT items, held, UNNEST(items) AS consequent FROM frequent WHERE len(items) > 1)
SELECT array_to_string(a.items, ',') AS antecedent, r.consequent, r.held AS baskets,
  CAST(((2 * CAST(r.held AS HUGEINT) * 10000 + a.held) // (2 * CAST(a.held AS HUGEINT))) * 0.0001 AS DECIMAL(10,4)) AS confidence,
  CAST(((2 * CAST(r.held AS HUGEINT) * t.n * 10000 + CAST(a.held AS HUGEINT) * o.held) // (2 * CAST(a.held AS HUGEINT) * o.held)) * 0.0001
       AS DECIMAL(20,4)) AS lift
FROM rules r
JOIN frequent a ON a.items = list_filter(r.items, lambda x: x <> r.consequent)
JOIN often o ON o.item = r.consequent
CROSS JOIN total t
