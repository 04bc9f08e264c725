-- installment_shortfall_by_loan: appended to warehouse_from_feeds.sql
SELECT previous_loan_id, COUNT(*) AS installment_rows,
       CAST(SUM(installment_amount) AS DECIMAL(25,2)) AS total_installment_amount,
       CAST(SUM(payment_amount) AS DECIMAL(25,2)) AS total_payment_amount,
       CAST(SUM(installment_amount) - SUM(payment_amount) AS DECIMAL(25,2)) AS shortfall,
       SUM(CASE WHEN payment_amount < installment_amount THEN 1 ELSE 0 END) AS underpaid_rows
FROM installments GROUP BY previous_loan_id
