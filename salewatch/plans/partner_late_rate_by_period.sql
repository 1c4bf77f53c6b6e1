-- Each delivery partner's own late-delivery rate per period.
SELECT CASE WHEN CAST(o.order_timestamp AS DATE) < DATE '2024-09-09' THEN 'pre' WHEN CAST(o.order_timestamp AS DATE) <= DATE '2024-09-19' THEN 'during' ELSE 'post' END AS timing, o.delivery_partner, CAST(COUNT(*) AS BIGINT) AS orders,
  CAST(COUNT(*) FILTER (WHERE o.actual_delivery_timestamp > o.expected_delivery_timestamp) AS BIGINT) AS late_orders,
  CASE WHEN (COUNT(*)) = 0 THEN NULL ELSE CAST(((2 * CAST(COUNT(*) FILTER (WHERE o.actual_delivery_timestamp > o.expected_delivery_timestamp) AS HUGEINT) * 10000 + (COUNT(*))) // (2 * CAST(COUNT(*) AS HUGEINT))) / 100 AS DECIMAL(10,2)) END AS late_rate_percentage
FROM shop_orders o GROUP BY 1, 2
