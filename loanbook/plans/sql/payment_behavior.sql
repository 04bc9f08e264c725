-- payment_behavior: appended to warehouse_from_feeds.sql
SELECT borrower_id, previous_loan_id, installment_amount, payment_amount, days_late,
       avg_days_late_per_borrower, lateness_rank
FROM (SELECT *, CAST(SUM(days_late) OVER (PARTITION BY borrower_id) AS DOUBLE)
                / COUNT(days_late) OVER (PARTITION BY borrower_id) AS avg_days_late_per_borrower,
             ROW_NUMBER() OVER (PARTITION BY borrower_id ORDER BY days_late DESC NULLS FIRST, installment_id) AS lateness_rank
      FROM payment_rows)
WHERE lateness_rank <= 5 ORDER BY borrower_id, lateness_rank
