-- On-time and late delivery percents per sale period.
WITH c AS (
  SELECT CASE WHEN CAST(o.order_timestamp AS DATE) < DATE '2024-09-09' THEN 'pre' WHEN CAST(o.order_timestamp AS DATE) <= DATE '2024-09-19' THEN 'during' ELSE 'post' END AS timing, COUNT(*) AS total,
    COUNT(*) FILTER (WHERE o.actual_delivery_timestamp <= o.expected_delivery_timestamp) AS ontime,
    COUNT(*) FILTER (WHERE o.actual_delivery_timestamp > o.expected_delivery_timestamp) AS late
  FROM shop_orders o GROUP BY 1)
SELECT timing, CASE WHEN (total) = 0 THEN NULL ELSE CAST(((2 * CAST(ontime AS HUGEINT) * 10000 + (total)) // (2 * CAST(total AS HUGEINT))) / 100 AS DECIMAL(10,2)) END AS ontime_delivery_percentage,
  CASE WHEN (total) = 0 THEN NULL ELSE CAST(((2 * CAST(late AS HUGEINT) * 10000 + (total)) // (2 * CAST(total AS HUGEINT))) / 100 AS DECIMAL(10,2)) END AS late_delivery_percentage
FROM c
