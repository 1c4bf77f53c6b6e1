-- Orders and net sales per active day per period, and the sale's ratio to before and after.
WITH ro AS (SELECT DISTINCT order_id FROM order_returns),
o AS (SELECT CASE WHEN CAST(o.order_timestamp AS DATE) < DATE '2024-09-09' THEN 'pre' WHEN CAST(o.order_timestamp AS DATE) <= DATE '2024-09-19' THEN 'during' ELSE 'post' END AS timing, CAST(o.order_timestamp AS DATE) AS d, ro.order_id IS NULL AS net, p.price
      FROM shop_orders o LEFT JOIN ro ON ro.order_id = o.order_id
      LEFT JOIN products p ON p.product_id = o.product_id),
g AS (SELECT timing, COUNT(*) AS o_n, COUNT(DISTINCT d) AS o_d,
        CAST(SUM(CASE WHEN net THEN price END) * 100 AS HUGEINT) AS s_c, COUNT(DISTINCT CASE WHEN net THEN d END) AS s_d
      FROM o GROUP BY timing),
w AS (SELECT
  MAX(CASE WHEN timing = 'pre' THEN o_n END) AS o_pre, MAX(CASE WHEN timing = 'pre' THEN o_d END) AS od_pre,
  MAX(CASE WHEN timing = 'during' THEN o_n END) AS o_dur, MAX(CASE WHEN timing = 'during' THEN o_d END) AS od_dur,
  MAX(CASE WHEN timing = 'post' THEN o_n END) AS o_post, MAX(CASE WHEN timing = 'post' THEN o_d END) AS od_post,
  MAX(CASE WHEN timing = 'pre' THEN s_c END) AS s_pre, MAX(CASE WHEN timing = 'pre' THEN s_d END) AS sd_pre,
  MAX(CASE WHEN timing = 'during' THEN s_c END) AS s_dur, MAX(CASE WHEN timing = 'during' THEN s_d END) AS sd_dur,
  MAX(CASE WHEN timing = 'post' THEN s_c END) AS s_post, MAX(CASE WHEN timing = 'post' THEN s_d END) AS sd_post
  FROM g)
SELECT 'orders_per_day' AS metric, CASE WHEN (od_pre) = 0 OR (od_pre) IS NULL THEN NULL ELSE CAST((SIGN(o_pre) * ((2 * ABS(CAST(o_pre AS HUGEINT)) * 100 + (od_pre)) // (2 * CAST(od_pre AS HUGEINT)))) / 100 AS DECIMAL(22,2)) END AS pre, CASE WHEN (od_dur) = 0 OR (od_dur) IS NULL THEN NULL ELSE CAST((SIGN(o_dur) * ((2 * ABS(CAST(o_dur AS HUGEINT)) * 100 + (od_dur)) // (2 * CAST(od_dur AS HUGEINT)))) / 100 AS DECIMAL(22,2)) END AS during,
  CASE WHEN (od_post) = 0 OR (od_post) IS NULL THEN NULL ELSE CAST((SIGN(o_post) * ((2 * ABS(CAST(o_post AS HUGEINT)) * 100 + (od_post)) // (2 * CAST(od_post AS HUGEINT)))) / 100 AS DECIMAL(22,2)) END AS post,
  CASE WHEN o_dur IS NULL OR o_pre IS NULL OR od_dur IS NULL OR od_pre IS NULL OR o_dur = 0 OR o_pre = 0 OR od_dur = 0 OR od_pre = 0 THEN NULL ELSE CASE WHEN (od_dur * o_pre) = 0 OR (od_dur * o_pre) IS NULL THEN NULL ELSE CAST((SIGN(o_dur * od_pre) * ((2 * ABS(CAST(o_dur * od_pre AS HUGEINT)) * 10000 + (od_dur * o_pre)) // (2 * CAST(od_dur * o_pre AS HUGEINT)))) / 10000 AS DECIMAL(20,4)) END END AS uplift_vs_pre,
  CASE WHEN o_dur IS NULL OR o_post IS NULL OR od_dur IS NULL OR od_post IS NULL OR o_dur = 0 OR o_post = 0 OR od_dur = 0 OR od_post = 0 THEN NULL ELSE CASE WHEN (od_dur * o_post) = 0 OR (od_dur * o_post) IS NULL THEN NULL ELSE CAST((SIGN(o_dur * od_post) * ((2 * ABS(CAST(o_dur * od_post AS HUGEINT)) * 10000 + (od_dur * o_post)) // (2 * CAST(od_dur * o_post AS HUGEINT)))) / 10000 AS DECIMAL(20,4)) END END AS uplift_vs_post
FROM w
UNION ALL
SELECT 'net_sales_per_day', CASE WHEN (sd_pre * 100) = 0 OR (sd_pre * 100) IS NULL THEN NULL ELSE CAST((SIGN(s_pre) * ((2 * ABS(CAST(s_pre AS HUGEINT)) * 100 + (sd_pre * 100)) // (2 * CAST(sd_pre * 100 AS HUGEINT)))) / 100 AS DECIMAL(22,2)) END, CASE WHEN (sd_dur * 100) = 0 OR (sd_dur * 100) IS NULL THEN NULL ELSE CAST((SIGN(s_dur) * ((2 * ABS(CAST(s_dur AS HUGEINT)) * 100 + (sd_dur * 100)) // (2 * CAST(sd_dur * 100 AS HUGEINT)))) / 100 AS DECIMAL(22,2)) END,
  CASE WHEN (sd_post * 100) = 0 OR (sd_post * 100) IS NULL THEN NULL ELSE CAST((SIGN(s_post) * ((2 * ABS(CAST(s_post AS HUGEINT)) * 100 + (sd_post * 100)) // (2 * CAST(sd_post * 100 AS HUGEINT)))) / 100 AS DECIMAL(22,2)) END,
  CASE WHEN s_dur IS NULL OR s_pre IS NULL OR sd_dur IS NULL OR sd_pre IS NULL OR s_dur = 0 OR s_pre = 0 OR sd_dur = 0 OR sd_pre = 0 THEN NULL ELSE CASE WHEN (sd_dur * s_pre) = 0 OR (sd_dur * s_pre) IS NULL THEN NULL ELSE CAST((SIGN(s_dur * sd_pre) * ((2 * ABS(CAST(s_dur * sd_pre AS HUGEINT)) * 10000 + (sd_dur * s_pre)) // (2 * CAST(sd_dur * s_pre AS HUGEINT)))) / 10000 AS DECIMAL(20,4)) END END,
  CASE WHEN s_dur IS NULL OR s_post IS NULL OR sd_dur IS NULL OR sd_post IS NULL OR s_dur = 0 OR s_post = 0 OR sd_dur = 0 OR sd_post = 0 THEN NULL ELSE CASE WHEN (sd_dur * s_post) = 0 OR (sd_dur * s_post) IS NULL THEN NULL ELSE CAST((SIGN(s_dur * sd_post) * ((2 * ABS(CAST(s_dur * sd_post AS HUGEINT)) * 10000 + (sd_dur * s_post)) // (2 * CAST(sd_dur * s_post AS HUGEINT)))) / 10000 AS DECIMAL(20,4)) END END
FROM w
