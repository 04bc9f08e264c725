-- payment_allocation: standalone
WITH parsed AS (
    SELECT *, CAST(trunc(CAST(DAYS_INSTALMENT AS DECIMAL(38, 10))) AS INT) AS due_day
    FROM installment_payment_feed
    WHERE SK_ID_PREV IS NOT NULL AND regexp_full_match(DAYS_INSTALMENT::VARCHAR, '-?[0-9]+(\.[0-9]+)?')
), due AS (
    SELECT SK_ID_PREV AS loan, NUM_INSTALMENT_NUMBER AS number, due_day,
           greatest(0, coalesce(max(CASE WHEN regexp_full_match(AMT_INSTALMENT::VARCHAR, '-?[0-9]+(\.[0-9]+)?')
                                         THEN CAST(AMT_INSTALMENT AS DECIMAL(15, 2)) END), 0)) AS amount_due
    FROM parsed GROUP BY ALL
), owed AS (
    SELECT *, sum(amount_due) OVER (PARTITION BY loan ORDER BY due_day, number NULLS FIRST) AS total FROM due
), payment AS (
    SELECT DISTINCT * EXCLUDE (extracted_at) FROM parsed
    WHERE regexp_full_match(DAYS_ENTRY_PAYMENT::VARCHAR, '-?[0-9]+(\.[0-9]+)?')
      AND regexp_full_match(AMT_PAYMENT::VARCHAR, '-?[0-9]+(\.[0-9]+)?')
), paid AS (
    SELECT SK_ID_PREV AS loan, CAST(trunc(CAST(DAYS_ENTRY_PAYMENT AS DECIMAL(38, 10))) AS INT) AS paid_day,
           sum(CAST(AMT_PAYMENT AS DECIMAL(15, 2))) AS amount
    FROM payment WHERE CAST(AMT_PAYMENT AS DECIMAL(15, 2)) > 0 GROUP BY ALL
), reached AS (
    SELECT loan, paid_day, sum(amount) OVER (PARTITION BY loan ORDER BY paid_day) AS total FROM paid
), settled AS (
    SELECT o.loan, o.number, o.due_day, o.amount_due, o.total, r.paid_day AS settled_day
    FROM owed o ASOF LEFT JOIN reached r ON o.loan = r.loan AND o.total <= r.total
), received AS (
    SELECT loan, sum(amount) AS amount FROM paid GROUP BY loan
)
SELECT s.loan AS previous_loan_id, s.number AS instalment_number, s.due_day,
       CAST(s.amount_due AS DECIMAL(15, 2)) AS amount_due, s.settled_day, s.settled_day - s.due_day AS days_late,
       CAST(least(s.amount_due, greatest(0, s.total - coalesce(r.amount, 0))) AS DECIMAL(15, 2)) AS amount_open
FROM settled s LEFT JOIN received r ON s.loan = r.loan
