-- unique_key_violations: standalone, over the raw feeds
SELECT 'application_feed' AS feed, 'SK_ID_CURR' AS key_column, SK_ID_CURR AS key_value, SUM(n) AS rows, COUNT(*) AS distinct_rows
FROM (SELECT *, COUNT(*) AS n FROM application_feed WHERE SK_ID_CURR IS NOT NULL GROUP BY ALL) GROUP BY SK_ID_CURR HAVING SUM(n) > 1
UNION ALL
SELECT 'previous_application_feed' AS feed, 'SK_ID_PREV' AS key_column, SK_ID_PREV AS key_value, SUM(n) AS rows, COUNT(*) AS distinct_rows
FROM (SELECT *, COUNT(*) AS n FROM previous_application_feed WHERE SK_ID_PREV IS NOT NULL GROUP BY ALL) GROUP BY SK_ID_PREV HAVING SUM(n) > 1
UNION ALL
SELECT 'bureau_feed' AS feed, 'SK_ID_BUREAU' AS key_column, SK_ID_BUREAU AS key_value, SUM(n) AS rows, COUNT(*) AS distinct_rows
FROM (SELECT *, COUNT(*) AS n FROM bureau_feed WHERE SK_ID_BUREAU IS NOT NULL GROUP BY ALL) GROUP BY SK_ID_BUREAU HAVING SUM(n) > 1
