-- days_late_histogram: appended to warehouse_from_feeds.sql
SELECT bin, lo / 1.0 + bin * (hi - lo) / 1.0 / 50 AS bin_low,
       lo / 1.0 + (bin + 1) * (hi - lo) / 1.0 / 50 AS bin_high, COUNT(*) AS count
FROM (SELECT x, lo, hi,
             CASE WHEN hi = lo THEN 0 ELSE LEAST((x - lo) * 50 // (hi - lo), 49) END AS bin
      FROM (SELECT CAST(ROUND(days_late * 1) AS HUGEINT) AS x FROM (SELECT borrower_id, previous_loan_id, CAST(installment_amount AS DOUBLE) AS installment_amount,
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
LIMIT 500) WHERE days_late IS NOT NULL) v,
           (SELECT MIN(CAST(ROUND(days_late * 1) AS HUGEINT)) AS lo, MAX(CAST(ROUND(days_late * 1) AS HUGEINT)) AS hi
            FROM (SELECT borrower_id, previous_loan_id, CAST(installment_amount AS DOUBLE) AS installment_amount,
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
LIMIT 500) WHERE days_late IS NOT NULL) s)
GROUP BY bin, lo, hi ORDER BY bin
