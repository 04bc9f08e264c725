-- income_band_exposure: appended to warehouse_from_feeds.sql
SELECT i AS income_band,
       CASE WHEN i > 1 THEN (i - 1) * 50000 END AS band_low, CASE WHEN i < 11 THEN i * 50000 END AS band_high,
       (SELECT COUNT(*) FROM borrowers WHERE LEAST(floor(income / 50000), 10) + 1 = i) AS borrowers,
       (SELECT COALESCE(SUM(credit_amount), 0) FROM bureau_records JOIN borrowers USING (borrower_id)
        WHERE LEAST(floor(income / 50000), 10) + 1 = i) AS total_credit_amount,
       (SELECT COALESCE(SUM(overdue_amount), 0) FROM bureau_records JOIN borrowers USING (borrower_id)
        WHERE LEAST(floor(income / 50000), 10) + 1 = i) AS total_overdue_amount
FROM range(1, 12) AS bands(i)
