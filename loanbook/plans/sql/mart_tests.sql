-- mart_tests: appended to warehouse_from_feeds.sql
SELECT test, table_name, column_name, failures, failures = 0 AS passed FROM (
    SELECT 'unique' AS test, 'dim_borrowers' AS table_name, 'borrower_id' AS column_name,
           (SELECT COUNT(*) FROM (SELECT borrower_id FROM dim_borrowers WHERE borrower_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)) AS failures
    UNION ALL SELECT 'not_null', 'dim_borrowers', 'borrower_id', (SELECT COUNT(*) FROM dim_borrowers WHERE borrower_id IS NULL)
    UNION ALL SELECT 'unique', 'dim_employment', 'borrower_id', (SELECT COUNT(*) FROM (SELECT borrower_id FROM dim_employment WHERE borrower_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1))
    UNION ALL SELECT 'not_null', 'dim_employment', 'borrower_id', (SELECT COUNT(*) FROM dim_employment WHERE borrower_id IS NULL)
    UNION ALL SELECT 'unique', 'dim_credit_profile', 'borrower_id', (SELECT COUNT(*) FROM (SELECT borrower_id FROM dim_credit_profile WHERE borrower_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1))
    UNION ALL SELECT 'not_null', 'dim_credit_profile', 'borrower_id', (SELECT COUNT(*) FROM dim_credit_profile WHERE borrower_id IS NULL)
    UNION ALL SELECT 'unique', 'dim_previous_loan_summary', 'borrower_id', (SELECT COUNT(*) FROM (SELECT borrower_id FROM dim_previous_loan_summary WHERE borrower_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1))
    UNION ALL SELECT 'not_null', 'dim_previous_loan_summary', 'borrower_id', (SELECT COUNT(*) FROM dim_previous_loan_summary WHERE borrower_id IS NULL)
    UNION ALL SELECT 'unique', 'fact_loan_applications', 'application_id', (SELECT COUNT(*) FROM (SELECT application_id FROM fact_loan_applications WHERE application_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1))
    UNION ALL SELECT 'not_null', 'fact_loan_applications', 'application_id', (SELECT COUNT(*) FROM fact_loan_applications WHERE application_id IS NULL)
    UNION ALL SELECT 'not_null', 'fact_loan_applications', 'borrower_id', (SELECT COUNT(*) FROM fact_loan_applications WHERE borrower_id IS NULL)
    UNION ALL SELECT 'relationships', 'fact_loan_applications', 'borrower_id', (SELECT COUNT(*) FROM fact_loan_applications WHERE borrower_id IS NOT NULL AND borrower_id NOT IN (SELECT borrower_id FROM dim_borrowers))
) t
