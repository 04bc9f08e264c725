-- late_payment_by_income_quartile: appended to warehouse_from_feeds.sql
SELECT q.income_quartile,
       COUNT(DISTINCT q.application_id) AS applications,
       COUNT(r.installment_id) AS installment_rows,
       CAST(SUM(r.days_late) AS DOUBLE) / NULLIF(COUNT(r.days_late), 0) AS avg_days_late,
       (SELECT CAST(SUM(f2.target) AS DOUBLE) / COUNT(f2.target) FROM fact_loan_applications f2
         JOIN income_quartiles q2 USING (application_id) WHERE q2.income_quartile = q.income_quartile) AS default_rate
FROM income_quartiles q LEFT JOIN payment_rows r ON r.borrower_id = q.borrower_id
GROUP BY q.income_quartile ORDER BY q.income_quartile
