-- Returns with reason 'No Longer Needed' per period, and how many were delivered late.
WITH pairs AS (SELECT r.return_id, r.return_reason, o.* FROM order_returns r JOIN shop_orders o ON o.order_id = r.order_id),
g AS (SELECT CASE WHEN CAST(o.order_timestamp AS DATE) < DATE '2024-09-09' THEN 'pre' WHEN CAST(o.order_timestamp AS DATE) <= DATE '2024-09-19' THEN 'during' ELSE 'post' END AS timing, COUNT(*) AS total_returned, COUNT(*) FILTER (WHERE o.actual_delivery_timestamp > o.expected_delivery_timestamp) AS delayed_returns
      FROM pairs o WHERE o.return_reason = 'No Longer Needed' GROUP BY 1)
SELECT timing, CAST(total_returned AS BIGINT) AS total_returned, CAST(delayed_returns AS BIGINT) AS delayed_returns,
  CASE WHEN (total_returned) = 0 THEN NULL ELSE CAST(((2 * CAST(delayed_returns AS HUGEINT) * 1000000 + (total_returned)) // (2 * CAST(total_returned AS HUGEINT))) / 10000 AS DECIMAL(10,4)) END AS delayed_percentage
FROM g
