-- top_late_borrowers: appended to warehouse_from_feeds.sql
SELECT CAST(borrower_id AS VARCHAR) AS borrower_id, avg_days_late
FROM (SELECT borrower_id, MAX(avg_days_late) AS avg_days_late FROM (SELECT borrower_id, previous_loan_id, CAST(installment_amount AS DOUBLE) AS installment_amount,
       CAST(payment_amount AS DOUBLE) AS payment_amount, days_late,
       SIGN(CAST(s_days * 100 AS HUGEINT)) * ((2 * ABS(CAST(s_days * 100 AS HUGEINT)) + n_days) // (2 * n_days)) / 100.0 AS avg_days_late, lateness_rank
FROM (SELECT r.*,
             SUM(r.days_late) OVER (PARTITION BY r.borrower_id) AS s_days,
             COUNT(r.days_late) OVER (PARTITION BY r.borrower_id) AS n_days,
             ROW_NUMBER() OVER (PARTITION BY r.borrower_id ORDER BY r.days_late DESC NULLS FIRST, r.installment_id) AS lateness_rank
      FROM payment_rows r
      LEFT JOIN dim_borrowers b ON r.borrower_id = b.borrower_id
      LEFT JOIN fact_loan_applications f ON r.borrower_id = f.borrower_id
      WHERE f.income BETWEEN 0 AND 300000)
WHERE lateness_rank <= 3
ORDER BY days_late DESC, borrower_id, lateness_rank
LIMIT 500) GROUP BY borrower_id)
ORDER BY avg_days_late DESC, borrower_id LIMIT 20
