-- point_in_time_features: standalone
WITH applications AS (
    SELECT SK_ID_CURR AS id, extracted_at AS known_at, MAX(CASE WHEN regexp_full_match(TARGET, '-?[0-9]+(\.[0-9]+)?')
        THEN CAST(trunc(CAST(TARGET AS DOUBLE)) AS INTEGER) ELSE 0 END) AS target
    FROM application_feed GROUP BY 1, 2),
bureau AS (
    SELECT id, known_at, COUNT(*) AS n, COUNT(*) FILTER (WHERE CREDIT_ACTIVE = 'Active') AS active,
        SUM(CASE WHEN regexp_full_match(AMT_CREDIT_SUM, '-?[0-9]+(\.[0-9]+)?') THEN CAST(AMT_CREDIT_SUM AS DECIMAL(15, 2)) ELSE 0 END) AS credit,
        SUM(CASE WHEN regexp_full_match(AMT_CREDIT_SUM_OVERDUE, '-?[0-9]+(\.[0-9]+)?') THEN CAST(AMT_CREDIT_SUM_OVERDUE AS DECIMAL(15, 2)) ELSE 0 END) AS overdue
    FROM applications a JOIN (SELECT * EXCLUDE (extracted_at), MIN(extracted_at) AS seen FROM bureau_feed GROUP BY ALL) f
        ON f.SK_ID_CURR = a.id AND f.seen <= a.known_at
    GROUP BY 1, 2),
previous AS (
    SELECT id, known_at, COUNT(*) AS n,
        SUM(CASE WHEN regexp_full_match(AMT_CREDIT, '-?[0-9]+(\.[0-9]+)?') THEN CAST(AMT_CREDIT AS DECIMAL(15, 2)) ELSE 0 END) AS amount
    FROM applications a JOIN (SELECT * EXCLUDE (extracted_at), MIN(extracted_at) AS seen FROM previous_application_feed GROUP BY ALL) f
        ON f.SK_ID_CURR = a.id AND f.seen <= a.known_at
    GROUP BY 1, 2),
payments AS (
    SELECT id, known_at, COUNT(*) AS n, COUNT(*) FILTER (WHERE
        CASE WHEN regexp_full_match(DAYS_INSTALMENT, '-?[0-9]+(\.[0-9]+)?') THEN trunc(CAST(DAYS_INSTALMENT AS DOUBLE)) END
        < CASE WHEN regexp_full_match(DAYS_ENTRY_PAYMENT, '-?[0-9]+(\.[0-9]+)?') THEN trunc(CAST(DAYS_ENTRY_PAYMENT AS DOUBLE)) END) AS late
    FROM applications a JOIN (SELECT * EXCLUDE (extracted_at), MIN(extracted_at) AS seen FROM installment_payment_feed GROUP BY ALL) f
        ON f.SK_ID_CURR = a.id AND f.seen <= a.known_at
    GROUP BY 1, 2)
SELECT a.id AS borrower_id, a.known_at, a.target, COALESCE(b.n, 0), COALESCE(b.active, 0), COALESCE(b.credit, 0), COALESCE(b.overdue, 0),
    COALESCE(p.n, 0), COALESCE(p.amount, 0), COALESCE(i.n, 0), COALESCE(i.late, 0)
FROM applications a
LEFT JOIN bureau b USING (id, known_at) LEFT JOIN previous p USING (id, known_at) LEFT JOIN payments i USING (id, known_at)
