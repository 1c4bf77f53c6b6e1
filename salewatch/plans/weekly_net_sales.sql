-- Net orders and net sales per calendar week number; empty weeks show 0.
WITH cal AS (SELECT full_date, CASE WHEN regexp_full_match(full_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(full_date, '%m/%d/%Y') AS DATE) END AS d FROM calendar_days),
cw AS (SELECT full_date, d, CAST((dayofyear(d) + 6 - dayofweek(d)) // 7 AS INTEGER) AS week_no FROM cal), net AS (SELECT o.* FROM shop_orders o
  WHERE NOT EXISTS (SELECT 1 FROM order_returns r WHERE r.order_id = o.order_id))
SELECT week_no, CAST(COUNT(o.order_id) AS BIGINT) AS net_orders,
  CAST(COALESCE(SUM(p.price), 0) AS DECIMAL(22,2)) AS net_sales
FROM cw LEFT JOIN net o ON cw.d = CAST(o.order_timestamp AS DATE)
LEFT JOIN products p ON p.product_id = o.product_id
GROUP BY week_no
ORDER BY week_no NULLS FIRST
