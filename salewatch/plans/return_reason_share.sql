-- Each (period, return reason) as a percent of all returns, sorted by period label.
WITH pairs AS (SELECT r.return_id, r.return_reason, o.* FROM order_returns r JOIN shop_orders o ON o.order_id = r.order_id),
g AS (SELECT CASE WHEN CAST(o.order_timestamp AS DATE) < DATE '2024-09-09' THEN 'pre' WHEN CAST(o.order_timestamp AS DATE) <= DATE '2024-09-19' THEN 'during' ELSE 'post' END AS timing, o.return_reason, COUNT(*) AS n FROM pairs o GROUP BY 1, 2),
t AS (SELECT SUM(n) AS total FROM g)
SELECT timing, return_reason, CASE WHEN (total) = 0 THEN NULL ELSE CAST(((2 * CAST(n AS HUGEINT) * 10000 + (total)) // (2 * CAST(total AS HUGEINT))) / 100 AS DECIMAL(10,2)) END AS percentage FROM g, t
ORDER BY timing
