-- accepted_value_violations: standalone, over the raw feeds
SELECT 'CODE_GENDER' AS column_name, CODE_GENDER AS value, COUNT(*) AS rows FROM application_feed
WHERE CODE_GENDER IS NOT NULL AND CODE_GENDER NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>') AND CODE_GENDER NOT IN ('M', 'F', 'XNA') GROUP BY CODE_GENDER
UNION ALL
SELECT 'TARGET', TARGET, COUNT(*) FROM application_feed
WHERE TARGET IS NOT NULL AND TARGET NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>') AND TARGET NOT IN ('0', '1') GROUP BY TARGET
