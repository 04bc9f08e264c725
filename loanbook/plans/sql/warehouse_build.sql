-- warehouse_build: appended to warehouse_from_feeds.sql
SELECT 'dim_borrowers' AS table_name, (SELECT COUNT(*) FROM dim_borrowers) AS rows
UNION ALL SELECT 'dim_employment', (SELECT COUNT(*) FROM dim_employment)
UNION ALL SELECT 'dim_credit_profile', (SELECT COUNT(*) FROM dim_credit_profile)
UNION ALL SELECT 'dim_previous_loan_summary', (SELECT COUNT(*) FROM dim_previous_loan_summary)
UNION ALL SELECT 'fact_loan_applications', (SELECT COUNT(*) FROM fact_loan_applications)
