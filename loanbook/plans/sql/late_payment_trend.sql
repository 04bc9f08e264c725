-- late_payment_trend: appended to warehouse_from_feeds.sql
SELECT CAST(date_trunc('month', timezone('UTC', f.extracted_at)) AS DATE) AS extract_month, p.loan_type,
       COUNT(*) AS payments,
       COUNT(*) FILTER (WHERE d > 0) AS late_payments,
       CAST(COUNT(*) FILTER (WHERE d > 0) AS DOUBLE) / NULLIF(COUNT(d), 0) AS late_share,
       SUM(d) / NULLIF(COUNT(d), 0) AS avg_days_after_due
FROM (SELECT DISTINCT *, CASE WHEN regexp_full_match(DAYS_ENTRY_PAYMENT, '-?[0-9]+(\.[0-9]+)?') THEN CAST(DAYS_ENTRY_PAYMENT AS DOUBLE) END
                - CASE WHEN regexp_full_match(DAYS_INSTALMENT, '-?[0-9]+(\.[0-9]+)?') THEN CAST(DAYS_INSTALMENT AS DOUBLE) END AS d
      FROM installment_payment_feed WHERE SK_ID_PREV IS NOT NULL) f
JOIN previous_loans p ON f.SK_ID_PREV = p.previous_loan_id
GROUP BY 1, 2 ORDER BY 1, 2
