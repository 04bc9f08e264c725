-- previous_loans_by_status: appended to warehouse_from_feeds.sql
SELECT contract_status, loan_type, COUNT(*) AS loans, COUNT(DISTINCT borrower_id) AS borrowers,
       CAST(SUM(loan_amount) AS DECIMAL(25,2)) AS total_amount,
       CAST(SUM(loan_amount) AS DOUBLE) / COUNT(*) AS avg_amount
FROM previous_loans GROUP BY contract_status, loan_type
