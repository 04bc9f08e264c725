-- full_load: appended to warehouse_from_feeds.sql
SELECT 'borrowers' AS table_name, (SELECT COUNT(*) FROM borrowers) AS rows_written, 'written' AS status
UNION ALL SELECT 'employment', (SELECT COUNT(*) FROM employment), 'written'
UNION ALL SELECT 'loan_applications', (SELECT COUNT(*) FROM loan_applications), 'written'
UNION ALL SELECT 'bureau_records', (SELECT COUNT(*) FROM bureau_records), 'written'
UNION ALL SELECT 'previous_loans', (SELECT COUNT(*) FROM previous_loans), 'written'
UNION ALL SELECT 'installments', (SELECT COUNT(*) FROM installments), 'written'
