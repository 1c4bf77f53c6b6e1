-- Returned share of order rows per Sunday-based week number of the calendar; weeks without orders show 0 orders and no rate.
WITH cal AS (SELECT full_date, CASE WHEN regexp_full_match(full_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(full_date, '%m/%d/%Y') AS DATE) END AS d FROM calendar_days),
cw AS (SELECT full_date, d, CAST((dayofyear(d) + 6 - dayofweek(d)) // 7 AS INTEGER) AS week_no FROM cal),
ro AS (SELECT DISTINCT order_id FROM order_returns),
daily AS (SELECT CAST(o.order_timestamp AS DATE) AS d, COUNT(*) AS n, COUNT(ro.order_id) AS r
          FROM shop_orders o LEFT JOIN ro ON ro.order_id = o.order_id GROUP BY 1),
w AS (SELECT week_no, CAST(COALESCE(SUM(daily.n), 0) AS BIGINT) AS orders, CAST(COALESCE(SUM(daily.r), 0) AS BIGINT) AS returned_orders
      FROM cw LEFT JOIN daily ON cw.d = daily.d GROUP BY week_no)
SELECT week_no, orders, returned_orders,
  CASE WHEN orders = 0 THEN NULL ELSE CAST(((2 * CAST(returned_orders AS HUGEINT) * 10000 + orders) // (2 * CAST(orders AS HUGEINT))) / 100 AS DECIMAL(10,2)) END AS return_rate_percentage
FROM w
ORDER BY week_no NULLS FIRST
