-- Distribution of whole days between a customer's consecutive distinct order times.
WITH d AS (SELECT DISTINCT customer_id, order_timestamp AS ts FROM shop_orders WHERE order_timestamp IS NOT NULL),
l AS (SELECT ts, LAG(ts) OVER (PARTITION BY customer_id ORDER BY ts) AS prev FROM d)
SELECT CAST(date_sub('day', prev, ts) AS BIGINT) AS gap_days, CAST(COUNT(*) AS BIGINT) AS gaps
FROM l WHERE prev IS NOT NULL GROUP BY 1
