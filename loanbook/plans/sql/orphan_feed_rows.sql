-- orphan_feed_rows: appended to warehouse_from_feeds.sql
SELECT feed, reason, SUM(n) AS rows FROM (
    SELECT 'bureau_feed' AS feed, 'null_parent_key' AS reason, CASE WHEN sk_id_curr IS NULL THEN 1 ELSE 0 END AS n FROM clean_bureau_all
    UNION ALL SELECT 'bureau_feed', 'unknown_parent', CASE WHEN sk_id_curr IS NOT NULL AND sk_id_curr NOT IN (SELECT borrower_id FROM borrowers) THEN 1 ELSE 0 END FROM clean_bureau_all
    UNION ALL SELECT 'previous_application_feed', 'null_parent_key', CASE WHEN sk_id_curr IS NULL THEN 1 ELSE 0 END FROM clean_previous_all
    UNION ALL SELECT 'previous_application_feed', 'unknown_parent', CASE WHEN sk_id_curr IS NOT NULL AND sk_id_curr NOT IN (SELECT borrower_id FROM borrowers) THEN 1 ELSE 0 END FROM clean_previous_all
    UNION ALL SELECT 'installment_payment_feed', 'null_parent_key', CASE WHEN sk_id_prev IS NULL THEN 1 ELSE 0 END FROM clean_installments_all
    UNION ALL SELECT 'installment_payment_feed', 'unknown_parent', CASE WHEN sk_id_prev IS NOT NULL AND sk_id_prev NOT IN (SELECT previous_loan_id FROM previous_loans) THEN 1 ELSE 0 END FROM clean_installments_all
) GROUP BY feed, reason
