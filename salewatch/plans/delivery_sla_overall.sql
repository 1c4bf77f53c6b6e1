-- Percent of all orders delivered on time and late, 4 places.
WITH c AS (
  SELECT COUNT(*) AS total,
    COUNT(*) FILTER (WHERE o.actual_delivery_timestamp <= o.expected_delivery_timestamp) AS ontime,
    COUNT(*) FILTER (WHERE o.actual_delivery_timestamp > o.expected_delivery_timestamp) AS late
  FROM shop_orders o)
SELECT CASE WHEN (total) = 0 THEN NULL ELSE CAST(((2 * CAST(ontime AS HUGEINT) * 1000000 + (total)) // (2 * CAST(total AS HUGEINT))) / 10000 AS DECIMAL(10,4)) END AS ontime_delivery_percentage,
  CASE WHEN (total) = 0 THEN NULL ELSE CAST(((2 * CAST(late AS HUGEINT) * 1000000 + (total)) // (2 * CAST(total AS HUGEINT))) / 10000 AS DECIMAL(10,4)) END AS late_delivery_percentage
FROM c
