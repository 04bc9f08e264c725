-- credit_type_default_rates: appended to warehouse_from_feeds.sql
SELECT h.credit_type, COUNT(*) AS applications, COUNT(DISTINCT f.borrower_id) AS borrowers,
       SIGN(CAST(SUM(f.target) * 10000 AS HUGEINT)) * ((2 * ABS(CAST(SUM(f.target) * 10000 AS HUGEINT)) + COUNT(f.target)) // (2 * COUNT(f.target))) / 100.0 AS default_rate_pct
FROM fact_loan_applications f
JOIN (SELECT DISTINCT borrower_id, credit_type FROM bureau_records) h ON f.borrower_id = h.borrower_id
GROUP BY h.credit_type
ORDER BY default_rate_pct DESC, h.credit_type
