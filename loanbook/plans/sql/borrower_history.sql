-- borrower_history: appended to warehouse_from_feeds.sql
, seen AS (
    SELECT DISTINCT SK_ID_CURR AS borrower_id, extracted_at,
           CASE WHEN CODE_GENDER IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>') OR CODE_GENDER IS NULL THEN 'XNA' ELSE CODE_GENDER END AS gender,
           COALESCE(CASE WHEN regexp_full_match(AMT_INCOME_TOTAL, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(AMT_INCOME_TOTAL AS DECIMAL(15,2)) END, 0)::DECIMAL(15,2) AS income,
           CASE WHEN NAME_EDUCATION_TYPE NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>') THEN NAME_EDUCATION_TYPE END AS education,
           CASE WHEN NAME_FAMILY_STATUS NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>') THEN NAME_FAMILY_STATUS END AS family_status
    FROM application_feed
), marked AS (
    SELECT *, LAG({'g': gender, 'i': income, 'e': education, 'f': family_status}) OVER (PARTITION BY borrower_id ORDER BY extracted_at)
              IS NOT DISTINCT FROM {'g': gender, 'i': income, 'e': education, 'f': family_status} AS same
    FROM seen
)
SELECT borrower_id, gender, income, education, family_status, extracted_at AS valid_from,
       LEAD(extracted_at) OVER (PARTITION BY borrower_id ORDER BY extracted_at) AS valid_to
FROM marked WHERE NOT same
