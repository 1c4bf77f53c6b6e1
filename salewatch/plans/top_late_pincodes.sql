-- Delivery postal codes with the five highest late-order counts, and their share of all late orders.
WITH g AS (SELECT o.pincode, COUNT(*) AS delay_orders FROM shop_orders o WHERE o.actual_delivery_timestamp > o.expected_delivery_timestamp GROUP BY 1),
s AS (SELECT *, CASE WHEN (SUM(delay_orders) OVER ()) = 0 THEN NULL ELSE CAST(((2 * CAST(delay_orders AS HUGEINT) * 10000 + (SUM(delay_orders) OVER ())) // (2 * CAST(SUM(delay_orders) OVER () AS HUGEINT))) / 100 AS DECIMAL(10,2)) END AS percentage,
        DENSE_RANK() OVER (ORDER BY delay_orders DESC) AS rnk FROM g)
SELECT pincode, CAST(delay_orders AS BIGINT) AS delay_orders, percentage FROM s WHERE rnk <= 5
