-- time_to_first_late_payment: standalone
WITH instalments AS (
    SELECT SK_ID_PREV AS loan, due, MAX(paid) AS paid
    FROM (SELECT *,
              CASE WHEN regexp_full_match(DAYS_INSTALMENT, '-?[0-9]+(\.[0-9]+)?') THEN trunc(CAST(DAYS_INSTALMENT AS DOUBLE)) END AS due,
              CASE WHEN regexp_full_match(DAYS_ENTRY_PAYMENT, '-?[0-9]+(\.[0-9]+)?') THEN trunc(CAST(DAYS_ENTRY_PAYMENT AS DOUBLE)) END AS paid
          FROM installment_payment_feed)
    WHERE SK_ID_PREV IS NOT NULL AND due IS NOT NULL
    GROUP BY loan, due, NUM_INSTALMENT_NUMBER),
types AS (
    SELECT SK_ID_PREV AS loan, COALESCE(MIN(NAME_CONTRACT_TYPE) FILTER (WHERE NAME_CONTRACT_TYPE NOT IN
        ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>')), 'UNKNOWN') AS loan_type
    FROM previous_application_feed GROUP BY 1),
loans AS (
    SELECT loan_type, MIN(due) FILTER (WHERE paid IS NULL OR paid > due) IS NOT NULL AS late,
        COALESCE(MIN(due) FILTER (WHERE paid IS NULL OR paid > due), MAX(due)) - MIN(due) AS seen
    FROM instalments JOIN types USING (loan) GROUP BY loan, loan_type),
days AS (
    SELECT d.loan_type, d.seen, COUNT(*) AS at_risk, COUNT(*) FILTER (WHERE l.late AND l.seen = d.seen) AS first_late
    FROM (SELECT DISTINCT loan_type, seen FROM loans WHERE late) d JOIN loans l ON l.loan_type = d.loan_type AND l.seen >= d.seen
    GROUP BY 1, 2)
SELECT loan_type, CAST(seen AS INTEGER) AS days_since_first_due, at_risk, first_late,
    (SELECT PRODUCT(1 - e.first_late / e.at_risk) FROM days e WHERE e.loan_type = d.loan_type AND e.seen <= d.seen) AS survival
FROM days d
