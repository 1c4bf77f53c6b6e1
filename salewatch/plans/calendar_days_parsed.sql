-- Each distinct calendar text with its parsed date, week number and copy counts.
WITH cal AS (SELECT full_date, CASE WHEN regexp_full_match(full_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(full_date, '%m/%d/%Y') AS DATE) END AS d FROM calendar_days),
cw AS (SELECT full_date, d, CAST((dayofyear(d) + 6 - dayofweek(d)) // 7 AS INTEGER) AS week_no FROM cal),
t AS (SELECT full_date, d, week_no, COUNT(*) AS copies FROM cw GROUP BY 1, 2, 3),
dc AS (SELECT d, COUNT(*) AS n FROM cw WHERE d IS NOT NULL GROUP BY d)
SELECT t.full_date, t.d AS calendar_date, t.week_no, CAST(t.copies AS BIGINT) AS copies,
  CAST(dc.n AS BIGINT) AS date_copies
FROM t LEFT JOIN dc ON dc.d = t.d
