-- Orders and late orders per delivery partner and postal code.
SELECT o.delivery_partner, o.pincode, CAST(COUNT(*) AS BIGINT) AS orders,
  CAST(COUNT(*) FILTER (WHERE o.actual_delivery_timestamp > o.expected_delivery_timestamp) AS BIGINT) AS late_orders,
  CASE WHEN (COUNT(*)) = 0 THEN NULL ELSE CAST(((2 * CAST(COUNT(*) FILTER (WHERE o.actual_delivery_timestamp > o.expected_delivery_timestamp) AS HUGEINT) * 10000 + (COUNT(*))) // (2 * CAST(COUNT(*) AS HUGEINT))) / 100 AS DECIMAL(10,2)) END AS late_rate_percentage
FROM shop_orders o GROUP BY 1, 2
