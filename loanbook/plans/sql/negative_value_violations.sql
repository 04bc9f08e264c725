-- negative_value_violations: appended to warehouse_from_feeds.sql
SELECT 'borrowers' AS table_name, 'income' AS column_name, borrower_id, CAST(income AS DECIMAL(15,2)) AS value FROM borrowers WHERE income < 0
UNION ALL SELECT 'employment', 'years_employed', borrower_id, CAST(years_employed AS DECIMAL(15,2)) FROM employment WHERE years_employed < 0
UNION ALL SELECT 'loan_applications', 'loan_amount', borrower_id, loan_amount FROM loan_applications WHERE loan_amount < 0
