-- risk_segmentation: appended to warehouse_from_feeds.sql
SELECT q.income_quartile,
       COUNT(*) AS total_applications,
       CAST(SUM(f.target) AS DOUBLE) / COUNT(f.target) AS default_rate,
       CAST(SUM(f.total_credit_amount) AS DOUBLE) / COUNT(f.total_credit_amount) AS avg_credit_exposure,
       CAST(SUM(f.total_overdue_amount) AS DOUBLE) / COUNT(f.total_overdue_amount) AS avg_overdue_amount,
       CAST(SUM(f.previous_loan_count) AS DOUBLE) / COUNT(f.previous_loan_count) AS avg_previous_loans
FROM fact_loan_applications f JOIN income_quartiles q USING (application_id)
GROUP BY q.income_quartile ORDER BY q.income_quartile
