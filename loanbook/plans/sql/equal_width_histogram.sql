-- equal_width_histogram: appended to warehouse_from_feeds.sql
SELECT target, bin, lo / 100.0 + bin * (hi - lo) / 100.0 / 60 AS bin_low,
       lo / 100.0 + (bin + 1) * (hi - lo) / 100.0 / 60 AS bin_high, COUNT(*) AS count
FROM (SELECT target, x, lo, hi,
             CASE WHEN hi = lo THEN 0 ELSE LEAST((x - lo) * 60 // (hi - lo), 59) END AS bin
      FROM (SELECT target, CAST(ROUND(loan_amount * 100) AS HUGEINT) AS x FROM (SELECT * FROM fact_loan_applications) WHERE loan_amount IS NOT NULL) v,
           (SELECT MIN(CAST(ROUND(loan_amount * 100) AS HUGEINT)) AS lo, MAX(CAST(ROUND(loan_amount * 100) AS HUGEINT)) AS hi
            FROM (SELECT * FROM fact_loan_applications) WHERE loan_amount IS NOT NULL) s)
GROUP BY target, bin, lo, hi ORDER BY target, bin
