-- risky_borrowers_by_outcome: appended to warehouse_from_feeds.sql
SELECT borrower_id, application_id, CAST(ROUND(loan_amount, 2) AS DOUBLE) AS loan_amount,
       CAST(ROUND(income, 2) AS DOUBLE) AS income,
       CAST(ROUND(total_credit_amount, 2) AS DOUBLE) AS total_credit_amount,
       CAST(ROUND(total_overdue_amount, 2) AS DOUBLE) AS total_overdue_amount, risk_rank
FROM (SELECT borrower_id, application_id, loan_amount, income, target, total_credit_amount, total_overdue_amount, risk_rank
FROM (SELECT *, RANK() OVER (PARTITION BY target ORDER BY total_overdue_amount DESC NULLS FIRST,
                                                       total_credit_amount DESC NULLS FIRST) AS risk_rank
      FROM fact_loan_applications)
WHERE risk_rank <= 10) WHERE target = 1 ORDER BY risk_rank, application_id
