-- Mean whole days from delivery to the return request, per reason.
WITH g AS (
  SELECT r.return_reason, COUNT(*) AS n, SUM(date_sub('day', o.actual_delivery_timestamp, r.returned_at)) AS s
  FROM order_returns r JOIN shop_orders o ON o.order_id = r.order_id
  WHERE r.returned_at IS NOT NULL AND o.actual_delivery_timestamp IS NOT NULL
  GROUP BY 1)
SELECT return_reason, CAST(n AS BIGINT) AS returns, CASE WHEN (n) = 0 OR (n) IS NULL THEN NULL ELSE CAST((SIGN(s) * ((2 * ABS(CAST(s AS HUGEINT)) * 100 + (n)) // (2 * CAST(n AS HUGEINT)))) / 100 AS DECIMAL(10,2)) END AS avg_days_to_return FROM g
