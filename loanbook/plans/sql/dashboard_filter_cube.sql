-- dashboard_filter_cube: appended to warehouse_from_feeds.sql
, applications AS (
    SELECT f.borrower_id, f.target, f.loan_amount, f.education, b.gender, CAST(LEAST(floor(f.income / 50000), 10) + 1 AS INT) AS band
    FROM fact_loan_applications f LEFT JOIN dim_borrowers b USING (borrower_id)),
choices AS (
    SELECT * FROM (SELECT DISTINCT gender FROM applications UNION SELECT NULL),
                  (SELECT DISTINCT education FROM applications UNION SELECT NULL),
                  (SELECT DISTINCT band FROM applications UNION SELECT NULL)),
payments AS (
    SELECT p.borrower_id, COUNT(*) AS n, SUM(i.days_late) AS days, COUNT(i.days_late) AS timed
    FROM installments i JOIN previous_loans p USING (previous_loan_id) GROUP BY p.borrower_id)
SELECT c.gender, c.education, c.band AS income_band, COUNT(*) AS total_applications,
       COUNT(*) FILTER (WHERE a.target = 1) AS total_defaults,
       (2 * 10000 * COUNT(*) FILTER (WHERE a.target = 1) + COUNT(a.target)) // (2 * COUNT(a.target)) / 100.0 AS default_rate_pct,
       (2 * CAST(SUM(a.loan_amount) * 100 AS HUGEINT) + COUNT(a.loan_amount)) // (2 * COUNT(a.loan_amount)) / 100.0 AS avg_loan_amount,
       CAST(COALESCE(SUM(p.n), 0) AS BIGINT) AS installment_rows,
       SIGN(SUM(p.days)) * ((200 * ABS(SUM(p.days)) + SUM(p.timed)) // (2 * SUM(p.timed))) / 100.0 AS avg_days_late
FROM choices c JOIN applications a
     ON (c.gender IS NULL OR c.gender = a.gender) AND (c.education IS NULL OR c.education = a.education)
        AND (c.band IS NULL OR c.band = a.band)
LEFT JOIN payments p ON p.borrower_id = a.borrower_id
GROUP BY c.gender, c.education, c.band
