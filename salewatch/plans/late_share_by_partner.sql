-- Each delivery partner's percent of all late orders.
WITH g AS (SELECT delivery_partner, COUNT(*) AS n FROM shop_orders o WHERE o.actual_delivery_timestamp > o.expected_delivery_timestamp GROUP BY 1),
t AS (SELECT SUM(n) AS total FROM g)
SELECT delivery_partner, CASE WHEN (total) = 0 THEN NULL ELSE CAST(((2 * CAST(n AS HUGEINT) * 10000 + (total)) // (2 * CAST(total AS HUGEINT))) / 100 AS DECIMAL(10,2)) END AS percentage_delayed FROM g, t
