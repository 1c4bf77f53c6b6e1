-- Baskets by number of lines, with each size's percent.
WITH s AS (SELECT order_id, COUNT(*) AS basket_lines FROM order_lines GROUP BY 1),
g AS (SELECT basket_lines, COUNT(*) AS baskets FROM s GROUP BY 1)
SELECT CAST(basket_lines AS BIGINT) AS basket_lines, CAST(baskets AS BIGINT) AS baskets,
  CASE WHEN (SUM(baskets) OVER ()) = 0 THEN NULL ELSE CAST(((2 * CAST(baskets AS HUGEINT) * 10000 + (SUM(baskets) OVER ())) // (2 * CAST(SUM(baskets) OVER () AS HUGEINT))) / 100 AS DECIMAL(10,2)) END AS percentage
FROM g
