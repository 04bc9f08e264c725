-- overdue_by_credit_type: appended to warehouse_from_feeds.sql
SELECT credit_type, COUNT(*) AS records, COUNT(DISTINCT borrower_id) AS borrowers,
       CAST(SUM(credit_amount) AS DECIMAL(25,2)) AS total_credit_amount,
       CAST(SUM(overdue_amount) AS DECIMAL(25,2)) AS total_overdue_amount,
       SUM(CASE WHEN credit_active = 'Active' THEN 1 ELSE 0 END) AS active_records,
       CASE WHEN SUM(credit_amount) <> 0 THEN CAST(SUM(overdue_amount) AS DOUBLE) / CAST(SUM(credit_amount) AS DOUBLE) END AS overdue_share
FROM bureau_records GROUP BY credit_type
