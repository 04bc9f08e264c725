-- risk_segmentation_labeled: appended to warehouse_from_feeds.sql
SELECT CASE q.income_quartile WHEN 1 THEN 'Q1 — Low Income' WHEN 2 THEN 'Q2 — Mid-Low Income'
            WHEN 3 THEN 'Q3 — Mid-High Income' ELSE 'Q4 — High Income' END AS income_quartile,
       COUNT(*) AS total_applications,
       SIGN(CAST(SUM(f.target) * 10000 AS HUGEINT)) * ((2 * ABS(CAST(SUM(f.target) * 10000 AS HUGEINT)) + COUNT(f.target)) // (2 * COUNT(f.target))) / 100.0 AS default_rate_pct,
       SIGN(CAST(SUM(f.total_credit_amount) * 100 AS HUGEINT)) * ((2 * ABS(CAST(SUM(f.total_credit_amount) * 100 AS HUGEINT)) + COUNT(f.total_credit_amount)) // (2 * COUNT(f.total_credit_amount))) / 100.0 AS avg_credit_exposure,
       SIGN(CAST(SUM(f.total_overdue_amount) * 100 AS HUGEINT)) * ((2 * ABS(CAST(SUM(f.total_overdue_amount) * 100 AS HUGEINT)) + COUNT(f.total_overdue_amount)) // (2 * COUNT(f.total_overdue_amount))) / 100.0 AS avg_overdue_amount,
       SIGN(CAST(SUM(f.previous_loan_count) * 100 AS HUGEINT)) * ((2 * ABS(CAST(SUM(f.previous_loan_count) * 100 AS HUGEINT)) + COUNT(f.previous_loan_count)) // (2 * COUNT(f.previous_loan_count))) / 100.0 AS avg_previous_loans
FROM fact_loan_applications f JOIN income_quartiles q USING (application_id)
GROUP BY q.income_quartile ORDER BY q.income_quartile
