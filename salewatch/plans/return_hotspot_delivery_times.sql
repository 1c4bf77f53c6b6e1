-- For the top return postal codes per period: mean whole days to delivery and days late.
WITH pairs AS (SELECT r.return_id, r.return_reason, o.* FROM order_returns r JOIN shop_orders o ON o.order_id = r.order_id),
g AS (SELECT CASE WHEN CAST(o.order_timestamp AS DATE) < DATE '2024-09-09' THEN 'pre' WHEN CAST(o.order_timestamp AS DATE) <= DATE '2024-09-19' THEN 'during' ELSE 'post' END AS timing, o.pincode, COUNT(*) AS returned_orders,
        SUM(date_sub('day', o.order_timestamp, o.actual_delivery_timestamp)) AS dd_s, COUNT(date_sub('day', o.order_timestamp, o.actual_delivery_timestamp)) AS dd_n, SUM(date_sub('day', o.expected_delivery_timestamp, o.actual_delivery_timestamp)) AS dl_s, COUNT(date_sub('day', o.expected_delivery_timestamp, o.actual_delivery_timestamp)) AS dl_n
      FROM pairs o GROUP BY 1, 2),
r AS (SELECT *, DENSE_RANK() OVER (PARTITION BY timing ORDER BY returned_orders DESC) AS rnk FROM g)
SELECT timing, pincode, CASE WHEN (dd_n) = 0 OR (dd_n) IS NULL THEN NULL ELSE CAST(SIGN(dd_s) * ((2 * ABS(CAST(dd_s AS HUGEINT)) * 1 + (dd_n)) // (2 * CAST(dd_n AS HUGEINT))) AS BIGINT) END AS delivery_time, CASE WHEN (dl_n) = 0 OR (dl_n) IS NULL THEN NULL ELSE CAST(SIGN(dl_s) * ((2 * ABS(CAST(dl_s AS HUGEINT)) * 1 + (dl_n)) // (2 * CAST(dl_n AS HUGEINT))) AS BIGINT) END AS delay_time
FROM r WHERE rnk <= 3
