-- Orders per Sunday-based week number of the calendar; weeks without orders show 0.
WITH cal AS (SELECT full_date, CASE WHEN regexp_full_match(full_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(full_date, '%m/%d/%Y') AS DATE) END AS d FROM calendar_days),
cw AS (SELECT full_date, d, CAST((dayofyear(d) + 6 - dayofweek(d)) // 7 AS INTEGER) AS week_no FROM cal)
SELECT week_no, CAST(COUNT(o.order_id) AS BIGINT) AS total_orders
FROM cw LEFT JOIN shop_orders o ON cw.d = CAST(o.order_timestamp AS DATE)
GROUP BY week_no
ORDER BY week_no NULLS FIRST
