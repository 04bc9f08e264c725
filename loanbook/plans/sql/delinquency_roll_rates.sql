-- delinquency_roll_rates: standalone
WITH instalments AS (
    SELECT SK_ID_PREV AS loan, NUM_INSTALMENT_NUMBER AS number, due, MAX(paid) - due AS late
    FROM (SELECT *,
              CASE WHEN regexp_full_match(DAYS_INSTALMENT, '-?[0-9]+(\.[0-9]+)?') THEN trunc(CAST(DAYS_INSTALMENT AS DOUBLE)) END AS due,
              CASE WHEN regexp_full_match(DAYS_ENTRY_PAYMENT, '-?[0-9]+(\.[0-9]+)?') THEN trunc(CAST(DAYS_ENTRY_PAYMENT AS DOUBLE)) END AS paid
          FROM installment_payment_feed)
    WHERE SK_ID_PREV IS NOT NULL AND due IS NOT NULL
    GROUP BY 1, 2, 3),
moves AS (
    SELECT stage AS from_stage, LEAD(stage) OVER (PARTITION BY loan ORDER BY due, number) AS to_stage
    FROM (SELECT *, CASE WHEN late IS NULL THEN 'unpaid' WHEN late <= 0 THEN 'on time' WHEN late <= 30 THEN '1-30'
                         WHEN late <= 60 THEN '31-60' WHEN late <= 90 THEN '61-90' ELSE 'over 90' END AS stage FROM instalments))
SELECT from_stage, to_stage, COUNT(*) AS transitions, COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY from_stage) AS share
FROM moves WHERE to_stage IS NOT NULL GROUP BY from_stage, to_stage
