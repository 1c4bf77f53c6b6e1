-- Share of customers who have ordered again within N days, per period of their first order.
WITH o AS (SELECT DISTINCT customer_id, order_timestamp AS t FROM shop_orders WHERE order_timestamp IS NOT NULL),
f AS (SELECT customer_id, MIN(t) AS first FROM o GROUP BY 1),
s AS (SELECT f.customer_id, f.first, MIN(o.t) AS second FROM f LEFT JOIN o ON o.customer_id = f.customer_id AND o.t > f.first GROUP BY 1, 2),
w AS (
  SELECT CASE WHEN CAST(first AS DATE) < DATE '2024-09-09' THEN 'pre' WHEN CAST(first AS DATE) <= DATE '2024-09-19' THEN 'during' ELSE 'post' END AS first_timing,
    date_sub('microsecond', first, COALESCE(second, (SELECT MAX(t) FROM o))) // 86400000000 AS days, second IS NOT NULL AS back
  FROM s),
e AS (
  SELECT d.first_timing, d.days, (SELECT COUNT(*) FROM w WHERE w.first_timing = d.first_timing AND w.days >= d.days) AS waiting, d.second_orders
  FROM (SELECT first_timing, days, COUNT(*) AS second_orders FROM w WHERE back GROUP BY 1, 2) d)
SELECT first_timing, days, waiting, second_orders,
  1 - PRODUCT(1 - second_orders / waiting) OVER (PARTITION BY first_timing ORDER BY days) AS share_back
FROM e
