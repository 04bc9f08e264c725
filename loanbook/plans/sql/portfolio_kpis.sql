-- portfolio_kpis: appended to warehouse_from_feeds.sql
SELECT COUNT(*) AS total_applications,
       SIGN(CAST(SUM(target) * 10000 AS HUGEINT)) * ((2 * ABS(CAST(SUM(target) * 10000 AS HUGEINT)) + NULLIF(COUNT(target), 0)) // (2 * NULLIF(COUNT(target), 0))) / 100.0 AS default_rate_pct,
       SIGN(CAST(SUM(income) * 100 AS HUGEINT)) * ((2 * ABS(CAST(SUM(income) * 100 AS HUGEINT)) + NULLIF(COUNT(income), 0)) // (2 * NULLIF(COUNT(income), 0))) / 100.0 AS avg_income,
       SIGN(CAST(SUM(loan_amount) * 100 AS HUGEINT)) * ((2 * ABS(CAST(SUM(loan_amount) * 100 AS HUGEINT)) + NULLIF(COUNT(loan_amount), 0)) // (2 * NULLIF(COUNT(loan_amount), 0))) / 100.0 AS avg_loan_amount,
       CASE WHEN COUNT(*) > 0 THEN SUM(CASE WHEN target = 1 THEN 1 ELSE 0 END) END AS total_defaults
FROM fact_loan_applications
