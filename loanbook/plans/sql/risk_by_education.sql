-- risk_by_education: appended to warehouse_from_feeds.sql
SELECT education, COUNT(*) AS total_applications,
       SIGN(CAST(SUM(target) * 10000 AS HUGEINT)) * ((2 * ABS(CAST(SUM(target) * 10000 AS HUGEINT)) + COUNT(target)) // (2 * COUNT(target))) / 100.0 AS default_rate_pct,
       SIGN(CAST(SUM(loan_amount) * 100 AS HUGEINT)) * ((2 * ABS(CAST(SUM(loan_amount) * 100 AS HUGEINT)) + COUNT(loan_amount)) // (2 * COUNT(loan_amount))) / 100.0 AS avg_loan_amount
FROM fact_loan_applications WHERE education IS NOT NULL
GROUP BY education ORDER BY default_rate_pct DESC, education
