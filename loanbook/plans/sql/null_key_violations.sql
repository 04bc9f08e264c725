-- null_key_violations: standalone, over the raw feeds
SELECT 'application_feed' AS feed, 'SK_ID_CURR' AS column_name, COUNT(*) FILTER (WHERE SK_ID_CURR IS NULL) AS null_rows, COUNT(*) AS total_rows FROM application_feed
UNION ALL SELECT 'bureau_feed', 'SK_ID_CURR', COUNT(*) FILTER (WHERE SK_ID_CURR IS NULL), COUNT(*) FROM bureau_feed
UNION ALL SELECT 'previous_application_feed', 'SK_ID_PREV', COUNT(*) FILTER (WHERE SK_ID_PREV IS NULL), COUNT(*) FROM previous_application_feed
UNION ALL SELECT 'previous_application_feed', 'SK_ID_CURR', COUNT(*) FILTER (WHERE SK_ID_CURR IS NULL), COUNT(*) FROM previous_application_feed
UNION ALL SELECT 'installment_payment_feed', 'SK_ID_PREV', COUNT(*) FILTER (WHERE SK_ID_PREV IS NULL), COUNT(*) FROM installment_payment_feed
