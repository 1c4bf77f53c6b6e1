-- Mean whole days to deliver and mean days late per partner and period.
WITH g AS (
  SELECT CASE WHEN CAST(o.order_timestamp AS DATE) < DATE '2024-09-09' THEN 'pre' WHEN CAST(o.order_timestamp AS DATE) <= DATE '2024-09-19' THEN 'during' ELSE 'post' END AS timing, o.delivery_partner, COUNT(*) AS n, SUM(date_sub('day', o.order_timestamp, o.actual_delivery_timestamp)) AS dd, SUM(date_sub('day', o.expected_delivery_timestamp, o.actual_delivery_timestamp)) AS dl
  FROM shop_orders o WHERE o.order_timestamp IS NOT NULL AND o.actual_delivery_timestamp IS NOT NULL
  GROUP BY 1, 2)
SELECT timing, delivery_partner, CAST(n AS BIGINT) AS delivered_orders,
  CASE WHEN (n) = 0 OR (n) IS NULL THEN NULL ELSE CAST((SIGN(dd) * ((2 * ABS(CAST(dd AS HUGEINT)) * 100 + (n)) // (2 * CAST(n AS HUGEINT)))) / 100 AS DECIMAL(10,2)) END AS avg_delivery_days, CASE WHEN (n) = 0 OR (n) IS NULL THEN NULL ELSE CAST((SIGN(dl) * ((2 * ABS(CAST(dl AS HUGEINT)) * 100 + (n)) // (2 * CAST(n AS HUGEINT)))) / 100 AS DECIMAL(10,2)) END AS avg_delay_days
FROM g
