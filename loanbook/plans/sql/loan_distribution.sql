-- loan_distribution: appended to warehouse_from_feeds.sql
SELECT f.application_id, f.loan_amount, f.target, f.income, f.occupation_type, f.years_employed, b.gender, b.education
FROM fact_loan_applications f LEFT JOIN dim_borrowers b ON f.borrower_id = b.borrower_id
WHERE f.income BETWEEN 0 AND 300000 AND f.loan_amount IS NOT NULL
ORDER BY f.application_id LIMIT 5000
