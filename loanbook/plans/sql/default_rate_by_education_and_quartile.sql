-- default_rate_by_education_and_quartile: appended to warehouse_from_feeds.sql
SELECT f.education, q.income_quartile, COUNT(*) AS applications,
       SIGN(CAST(SUM(f.target) * 10000 AS HUGEINT)) * ((2 * ABS(CAST(SUM(f.target) * 10000 AS HUGEINT)) + COUNT(f.target)) // (2 * COUNT(f.target))) / 100.0 AS default_rate_pct
FROM fact_loan_applications f JOIN income_quartiles q USING (application_id)
WHERE f.education IS NOT NULL
GROUP BY f.education, q.income_quartile ORDER BY f.education, q.income_quartile
