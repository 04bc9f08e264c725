-- The warehouse one full load and build produce from the four raw feeds, as a chain
-- of DuckDB common table expressions over views named application_feed, bureau_feed,
-- previous_application_feed and installment_payment_feed. Written independently of
-- the Spark code so that each can check the other. Query files append a SELECT.
WITH
app_raw AS (
    SELECT DISTINCT
        SK_ID_CURR AS k_id,
        CASE WHEN CODE_GENDER IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>') THEN NULL ELSE CODE_GENDER END AS k_gender,
        CASE WHEN AMT_INCOME_TOTAL IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>') THEN NULL
             WHEN regexp_full_match(AMT_INCOME_TOTAL, '-?[0-9]+(\.[0-9]+)?') THEN CAST(TRY_CAST(AMT_INCOME_TOTAL AS DECIMAL(38,12)) AS VARCHAR)
             ELSE AMT_INCOME_TOTAL END AS k_income,
        CASE WHEN TARGET IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>') THEN NULL
             WHEN regexp_full_match(TARGET, '-?[0-9]+(\.[0-9]+)?') THEN CAST(TRY_CAST(TARGET AS DECIMAL(38,12)) AS VARCHAR)
             ELSE TARGET END AS k_target,
        CASE WHEN DAYS_EMPLOYED IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>') THEN NULL
             WHEN regexp_full_match(DAYS_EMPLOYED, '-?[0-9]+(\.[0-9]+)?') THEN CAST(TRY_CAST(DAYS_EMPLOYED AS DECIMAL(38,12)) AS VARCHAR)
             ELSE DAYS_EMPLOYED END AS k_days,
        CASE WHEN OCCUPATION_TYPE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>') THEN NULL ELSE OCCUPATION_TYPE END AS k_occupation,
        CASE WHEN NAME_EDUCATION_TYPE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>') THEN NULL ELSE NAME_EDUCATION_TYPE END AS k_education,
        CASE WHEN NAME_FAMILY_STATUS IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>') THEN NULL ELSE NAME_FAMILY_STATUS END AS k_family
    FROM application_feed
),
clean_app AS (
    SELECT
        k_id AS sk_id_curr,
        COALESCE(k_gender, 'XNA') AS code_gender,
        COALESCE(CASE WHEN regexp_full_match(k_income, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(k_income AS DECIMAL(15,2)) END, 0)::DECIMAL(15,2) AS amt_income_total,
        COALESCE(CASE WHEN regexp_full_match(k_target, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(TRUNC(CAST(k_target AS DECIMAL(38,12))) AS INTEGER) END, 0) AS target,
        CASE WHEN regexp_full_match(k_days, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(TRUNC(CAST(k_days AS DECIMAL(38,12))) AS INTEGER) END AS days_employed,
        k_occupation AS occupation_type,
        k_education AS name_education_type,
        k_family AS name_family_status
    FROM app_raw
),
bureau_raw AS (
    SELECT DISTINCT
        SK_ID_CURR AS k_id,
        CASE WHEN CREDIT_ACTIVE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>') THEN NULL ELSE CREDIT_ACTIVE END AS k_active,
        CASE WHEN CREDIT_TYPE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>') THEN NULL ELSE CREDIT_TYPE END AS k_type,
        CASE WHEN AMT_CREDIT_SUM IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>') THEN NULL
             WHEN regexp_full_match(AMT_CREDIT_SUM, '-?[0-9]+(\.[0-9]+)?') THEN CAST(TRY_CAST(AMT_CREDIT_SUM AS DECIMAL(38,12)) AS VARCHAR)
             ELSE AMT_CREDIT_SUM END AS k_credit,
        CASE WHEN AMT_CREDIT_SUM_OVERDUE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>') THEN NULL
             WHEN regexp_full_match(AMT_CREDIT_SUM_OVERDUE, '-?[0-9]+(\.[0-9]+)?') THEN CAST(TRY_CAST(AMT_CREDIT_SUM_OVERDUE AS DECIMAL(38,12)) AS VARCHAR)
             ELSE AMT_CREDIT_SUM_OVERDUE END AS k_overdue
    FROM bureau_feed
),
clean_bureau_all AS (
    SELECT
        k_id AS sk_id_curr,
        COALESCE(k_active, 'UNKNOWN') AS credit_active,
        COALESCE(k_type, 'UNKNOWN') AS credit_type,
        COALESCE(CASE WHEN regexp_full_match(k_credit, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(k_credit AS DECIMAL(15,2)) END, 0)::DECIMAL(15,2) AS amt_credit_sum,
        COALESCE(CASE WHEN regexp_full_match(k_overdue, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(k_overdue AS DECIMAL(15,2)) END, 0)::DECIMAL(15,2) AS amt_credit_sum_overdue
    FROM bureau_raw
),
clean_bureau AS (SELECT * FROM clean_bureau_all WHERE sk_id_curr IS NOT NULL),
previous_raw AS (
    SELECT DISTINCT
        SK_ID_PREV AS k_prev,
        SK_ID_CURR AS k_id,
        CASE WHEN AMT_CREDIT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>') THEN NULL
             WHEN regexp_full_match(AMT_CREDIT, '-?[0-9]+(\.[0-9]+)?') THEN CAST(TRY_CAST(AMT_CREDIT AS DECIMAL(38,12)) AS VARCHAR)
             ELSE AMT_CREDIT END AS k_credit,
        CASE WHEN NAME_CONTRACT_STATUS IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>') THEN NULL ELSE NAME_CONTRACT_STATUS END AS k_status,
        CASE WHEN NAME_CONTRACT_TYPE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>') THEN NULL ELSE NAME_CONTRACT_TYPE END AS k_type
    FROM previous_application_feed
),
clean_previous_all AS (
    SELECT
        k_prev AS sk_id_prev,
        k_id AS sk_id_curr,
        COALESCE(CASE WHEN regexp_full_match(k_credit, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(k_credit AS DECIMAL(15,2)) END, 0)::DECIMAL(15,2) AS amt_credit,
        COALESCE(k_status, 'UNKNOWN') AS name_contract_status,
        COALESCE(k_type, 'UNKNOWN') AS name_contract_type
    FROM previous_raw
),
clean_previous AS (SELECT * FROM clean_previous_all WHERE sk_id_curr IS NOT NULL),
installments_raw AS (
    SELECT DISTINCT
        SK_ID_PREV AS k_prev,
        CASE WHEN AMT_INSTALMENT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>') THEN NULL
             WHEN regexp_full_match(AMT_INSTALMENT, '-?[0-9]+(\.[0-9]+)?') THEN CAST(TRY_CAST(AMT_INSTALMENT AS DECIMAL(38,12)) AS VARCHAR)
             ELSE AMT_INSTALMENT END AS k_due,
        CASE WHEN AMT_PAYMENT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>') THEN NULL
             WHEN regexp_full_match(AMT_PAYMENT, '-?[0-9]+(\.[0-9]+)?') THEN CAST(TRY_CAST(AMT_PAYMENT AS DECIMAL(38,12)) AS VARCHAR)
             ELSE AMT_PAYMENT END AS k_paid,
        CASE WHEN DAYS_ENTRY_PAYMENT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>') THEN NULL
             WHEN regexp_full_match(DAYS_ENTRY_PAYMENT, '-?[0-9]+(\.[0-9]+)?') THEN CAST(TRY_CAST(DAYS_ENTRY_PAYMENT AS DECIMAL(38,12)) AS VARCHAR)
             ELSE DAYS_ENTRY_PAYMENT END AS k_day
    FROM installment_payment_feed
),
clean_installments_all AS (
    SELECT
        k_prev AS sk_id_prev,
        COALESCE(CASE WHEN regexp_full_match(k_due, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(k_due AS DECIMAL(15,2)) END, 0)::DECIMAL(15,2) AS amt_instalment,
        COALESCE(CASE WHEN regexp_full_match(k_paid, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(k_paid AS DECIMAL(15,2)) END, 0)::DECIMAL(15,2) AS amt_payment,
        COALESCE(CASE WHEN regexp_full_match(k_day, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(TRUNC(CAST(k_day AS DECIMAL(38,12))) AS INTEGER) END, 0) AS days_entry_payment
    FROM installments_raw
),
clean_installments AS (SELECT * FROM clean_installments_all WHERE sk_id_prev IS NOT NULL),
winners AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, ROW_NUMBER() OVER (
            PARTITION BY sk_id_curr
            ORDER BY code_gender ASC NULLS LAST, amt_income_total ASC NULLS LAST, target ASC NULLS LAST,
                     days_employed ASC NULLS LAST, occupation_type ASC NULLS LAST,
                     name_education_type ASC NULLS LAST, name_family_status ASC NULLS LAST) AS rn
        FROM clean_app
    ) WHERE rn = 1
),
borrowers AS (
    SELECT sk_id_curr AS borrower_id, code_gender AS gender, amt_income_total AS income,
           name_education_type AS education, name_family_status AS family_status
    FROM winners
),
employment AS (
    SELECT ROW_NUMBER() OVER (ORDER BY borrower_id, years_employed NULLS LAST, occupation_type NULLS LAST) AS employment_id, *
    FROM (
        SELECT sk_id_curr AS borrower_id,
               CASE WHEN days_employed < 0 THEN 0 ELSE days_employed END AS years_employed,
               COALESCE(occupation_type, 'UNKNOWN') AS occupation_type
        FROM winners WHERE sk_id_curr IN (SELECT borrower_id FROM borrowers)
    )
),
loan_applications AS (
    SELECT ROW_NUMBER() OVER (ORDER BY borrower_id, loan_amount NULLS LAST, target NULLS LAST) AS application_id, *
    FROM (
        SELECT sk_id_curr AS borrower_id, amt_income_total AS loan_amount,
               CAST(NULL AS DECIMAL(15,2)) AS annuity, CAST(NULL AS INTEGER) AS credit_term, target
        FROM clean_app
    )
),
bureau_records AS (
    SELECT ROW_NUMBER() OVER (ORDER BY borrower_id, credit_active, credit_type, credit_amount, overdue_amount) AS bureau_id, *
    FROM (
        SELECT sk_id_curr AS borrower_id, credit_active, credit_type,
               amt_credit_sum AS credit_amount, amt_credit_sum_overdue AS overdue_amount
        FROM clean_bureau WHERE sk_id_curr IN (SELECT borrower_id FROM borrowers)
    )
),
previous_loans AS (
    SELECT sk_id_prev AS previous_loan_id, sk_id_curr AS borrower_id, amt_credit AS loan_amount,
           name_contract_status AS contract_status, name_contract_type AS loan_type
    FROM clean_previous WHERE sk_id_curr IN (SELECT borrower_id FROM borrowers)
),
installments AS (
    SELECT ROW_NUMBER() OVER (ORDER BY previous_loan_id, installment_amount, payment_amount, days_late) AS installment_id, *
    FROM (
        SELECT sk_id_prev AS previous_loan_id, amt_instalment AS installment_amount,
               amt_payment AS payment_amount, days_entry_payment AS days_late
        FROM clean_installments WHERE sk_id_prev IN (SELECT previous_loan_id FROM previous_loans)
    )
),
dim_borrowers AS (
    SELECT borrower_id, gender, education, family_status, income FROM borrowers
),
dim_employment AS (
    SELECT borrower_id, occupation_type, years_employed FROM employment
),
dim_credit_profile AS (
    SELECT borrower_id,
           COUNT(*) AS total_bureau_records,
           CAST(SUM(credit_amount) AS DECIMAL(25,2)) AS total_credit_amount,
           CAST(SUM(overdue_amount) AS DECIMAL(25,2)) AS total_overdue_amount,
           SUM(CASE WHEN credit_active = 'Active' THEN 1 ELSE 0 END) AS active_credit_count
    FROM bureau_records GROUP BY borrower_id
),
dim_previous_loan_summary AS (
    SELECT borrower_id,
           COUNT(*) AS previous_loan_count,
           CAST(SUM(loan_amount) AS DOUBLE) / COUNT(*) AS avg_previous_loan_amount,
           CAST(SUM(loan_amount) AS DECIMAL(25,2)) AS total_previous_loan_amount
    FROM previous_loans GROUP BY borrower_id
),
fact_loan_applications AS (
    SELECT a.application_id, a.borrower_id, a.loan_amount, a.target,
           b.income, b.education, b.family_status,
           e.occupation_type, e.years_employed,
           COALESCE(c.total_bureau_records, 0) AS total_bureau_records,
           COALESCE(c.total_credit_amount, 0)::DECIMAL(25,2) AS total_credit_amount,
           COALESCE(c.total_overdue_amount, 0)::DECIMAL(25,2) AS total_overdue_amount,
           COALESCE(c.active_credit_count, 0) AS active_credit_count,
           COALESCE(p.previous_loan_count, 0) AS previous_loan_count,
           COALESCE(p.avg_previous_loan_amount, 0) AS avg_previous_loan_amount,
           COALESCE(p.total_previous_loan_amount, 0)::DECIMAL(25,2) AS total_previous_loan_amount
    FROM loan_applications a
    LEFT JOIN dim_borrowers b ON a.borrower_id = b.borrower_id
    LEFT JOIN dim_employment e ON a.borrower_id = e.borrower_id
    LEFT JOIN dim_credit_profile c ON a.borrower_id = c.borrower_id
    LEFT JOIN dim_previous_loan_summary p ON a.borrower_id = p.borrower_id
),
income_quartiles AS (
    SELECT application_id, borrower_id, income,
           NTILE(4) OVER (ORDER BY income ASC NULLS LAST, application_id) AS income_quartile
    FROM fact_loan_applications
),
payment_rows AS (
    SELECT p.borrower_id, i.*
    FROM installments i JOIN previous_loans p ON i.previous_loan_id = p.previous_loan_id
)
