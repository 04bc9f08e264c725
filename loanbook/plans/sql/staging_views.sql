-- staging_views: appended to warehouse_from_feeds.sql
SELECT 'stg_borrowers' AS view_name, 5 AS column_count, (SELECT COUNT(*) FROM borrowers) AS rows
UNION ALL SELECT 'stg_employment', 3, (SELECT COUNT(*) FROM employment)
UNION ALL SELECT 'stg_loan_applications', 4, (SELECT COUNT(*) FROM loan_applications)
UNION ALL SELECT 'stg_bureau_records', 6, (SELECT COUNT(*) FROM bureau_records)
UNION ALL SELECT 'stg_previous_loans', 5, (SELECT COUNT(*) FROM previous_loans)
UNION ALL SELECT 'stg_installments', 5, (SELECT COUNT(*) FROM installments)
