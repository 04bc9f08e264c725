-- occupation_defaults: appended to warehouse_from_feeds.sql
SELECT occupation_type, COUNT(*) AS total,
       SIGN(CAST(SUM(target) * 10000 AS HUGEINT)) * ((2 * ABS(CAST(SUM(target) * 10000 AS HUGEINT)) + COUNT(target)) // (2 * COUNT(target))) / 100.0 AS default_rate_pct
FROM fact_loan_applications WHERE occupation_type IS NOT NULL
GROUP BY occupation_type HAVING COUNT(*) > 100
ORDER BY default_rate_pct DESC, occupation_type LIMIT 15
