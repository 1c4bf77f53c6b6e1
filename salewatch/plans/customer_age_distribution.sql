-- Accounts and their percent in five age bands, sorted by band label.
WITH b AS (SELECT CASE WHEN age BETWEEN 18 AND 30 THEN '18-30' WHEN age BETWEEN 31 AND 40 THEN '31-40' WHEN age BETWEEN 41 AND 50 THEN '41-50' WHEN age BETWEEN 51 AND 60 THEN '51-60' ELSE '60+' END AS age_group FROM shoppers),
g AS (SELECT age_group, COUNT(*) AS customers FROM b GROUP BY age_group),
t AS (SELECT SUM(customers) AS total FROM g)
SELECT age_group, CAST(customers AS BIGINT) AS customers, CASE WHEN (total) = 0 THEN NULL ELSE CAST(((2 * CAST(customers AS HUGEINT) * 10000 + (total)) // (2 * CAST(total AS HUGEINT))) / 100 AS DECIMAL(10,2)) END AS percentage
FROM g, t
ORDER BY age_group
