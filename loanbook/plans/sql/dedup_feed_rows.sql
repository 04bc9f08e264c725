-- dedup_feed_rows: standalone, over the raw feeds
SELECT MIN(SK_ID_CURR) AS SK_ID_CURR, MIN(CREDIT_ACTIVE) AS CREDIT_ACTIVE, MIN(CREDIT_TYPE) AS CREDIT_TYPE,
       MIN(AMT_CREDIT_SUM) AS AMT_CREDIT_SUM, MIN(AMT_CREDIT_SUM_OVERDUE) AS AMT_CREDIT_SUM_OVERDUE, COUNT(*) AS row_count
FROM bureau_feed
GROUP BY SK_ID_CURR, CASE WHEN CREDIT_ACTIVE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>') THEN NULL ELSE CREDIT_ACTIVE END, CASE WHEN CREDIT_TYPE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>') THEN NULL ELSE CREDIT_TYPE END,
         CASE WHEN AMT_CREDIT_SUM IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>') THEN NULL WHEN regexp_full_match(AMT_CREDIT_SUM, '-?[0-9]+(\.[0-9]+)?') THEN CAST(TRY_CAST(AMT_CREDIT_SUM AS DECIMAL(38,12)) AS VARCHAR) ELSE AMT_CREDIT_SUM END, CASE WHEN AMT_CREDIT_SUM_OVERDUE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>') THEN NULL WHEN regexp_full_match(AMT_CREDIT_SUM_OVERDUE, '-?[0-9]+(\.[0-9]+)?') THEN CAST(TRY_CAST(AMT_CREDIT_SUM_OVERDUE AS DECIMAL(38,12)) AS VARCHAR) ELSE AMT_CREDIT_SUM_OVERDUE END
