-- Percent of customer accounts per exact gender value, largest first.
WITH g AS (SELECT gender, COUNT(*) AS n FROM shoppers GROUP BY gender),
t AS (SELECT SUM(n) AS total FROM g)
SELECT gender, CASE WHEN (total) = 0 THEN NULL ELSE CAST(((2 * CAST(n AS HUGEINT) * 10000 + (total)) // (2 * CAST(total AS HUGEINT))) / 100 AS DECIMAL(10,2)) END AS percentage
FROM g, t
ORDER BY percentage DESC
