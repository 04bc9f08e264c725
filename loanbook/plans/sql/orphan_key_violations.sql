-- orphan_key_violations: standalone, over the raw feeds
SELECT 'bureau_feed' AS child, 'SK_ID_CURR' AS child_column, 'application_feed' AS parent,
       COUNT(*) FILTER (WHERE SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM application_feed WHERE SK_ID_CURR IS NOT NULL)) AS orphan_rows,
       COUNT(DISTINCT SK_ID_CURR) FILTER (WHERE SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM application_feed WHERE SK_ID_CURR IS NOT NULL)) AS orphan_keys,
       COUNT(*) AS child_rows
FROM bureau_feed WHERE SK_ID_CURR IS NOT NULL
UNION ALL
SELECT 'previous_application_feed' AS child, 'SK_ID_CURR' AS child_column, 'application_feed' AS parent,
       COUNT(*) FILTER (WHERE SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM application_feed WHERE SK_ID_CURR IS NOT NULL)) AS orphan_rows,
       COUNT(DISTINCT SK_ID_CURR) FILTER (WHERE SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM application_feed WHERE SK_ID_CURR IS NOT NULL)) AS orphan_keys,
       COUNT(*) AS child_rows
FROM previous_application_feed WHERE SK_ID_CURR IS NOT NULL
UNION ALL
SELECT 'installment_payment_feed' AS child, 'SK_ID_PREV' AS child_column, 'previous_application_feed' AS parent,
       COUNT(*) FILTER (WHERE SK_ID_PREV NOT IN (SELECT SK_ID_PREV FROM previous_application_feed WHERE SK_ID_PREV IS NOT NULL)) AS orphan_rows,
       COUNT(DISTINCT SK_ID_PREV) FILTER (WHERE SK_ID_PREV NOT IN (SELECT SK_ID_PREV FROM previous_application_feed WHERE SK_ID_PREV IS NOT NULL)) AS orphan_keys,
       COUNT(*) AS child_rows
FROM installment_payment_feed WHERE SK_ID_PREV IS NOT NULL
