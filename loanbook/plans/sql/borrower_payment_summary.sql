-- borrower_payment_summary: appended to warehouse_from_feeds.sql
SELECT borrower_id, COUNT(DISTINCT previous_loan_id) AS previous_loans, COUNT(*) AS installment_rows,
       CAST(SUM(installment_amount) AS DECIMAL(25,2)) AS total_installment_amount,
       CAST(SUM(payment_amount) AS DECIMAL(25,2)) AS total_payment_amount,
       CAST(SUM(days_late) AS DOUBLE) / COUNT(days_late) AS avg_days_late,
       MIN(days_late) AS min_days_late, MAX(days_late) AS max_days_late
FROM payment_rows GROUP BY borrower_id
