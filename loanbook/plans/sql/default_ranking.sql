-- default_ranking: appended to warehouse_from_feeds.sql
SELECT borrower_id, application_id, loan_amount, income, target, total_credit_amount, total_overdue_amount, risk_rank
FROM (SELECT *, RANK() OVER (PARTITION BY target ORDER BY total_overdue_amount DESC NULLS FIRST,
                                                       total_credit_amount DESC NULLS FIRST) AS risk_rank
      FROM fact_loan_applications)
WHERE risk_rank <= 10
ORDER BY target DESC, risk_rank, application_id
