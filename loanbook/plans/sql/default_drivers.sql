-- default_drivers: appended to warehouse_from_feeds.sql
, long AS (
    SELECT f.target, u.attribute, u.label, u.number
    FROM fact_loan_applications f LEFT JOIN dim_borrowers b USING (borrower_id),
         LATERAL (VALUES ('gender', b.gender, NULL::DOUBLE), ('education', f.education, NULL), ('family_status', f.family_status, NULL),
                         ('occupation_type', f.occupation_type, NULL), ('income', NULL, f.income::DOUBLE),
                         ('years_employed', NULL, f.years_employed), ('total_credit_amount', NULL, f.total_credit_amount::DOUBLE),
                         ('total_overdue_amount', NULL, f.total_overdue_amount::DOUBLE), ('active_credit_count', NULL, f.active_credit_count),
                         ('previous_loan_count', NULL, f.previous_loan_count)) u(attribute, label, number)
), grouped AS (
    SELECT attribute, target, CASE WHEN number IS NULL THEN label ELSE CAST(
        1 + 10 * (RANK() OVER (PARTITION BY attribute, number IS NULL ORDER BY number) - 1)
          // COUNT(number) OVER (PARTITION BY attribute) AS VARCHAR) END AS value
    FROM long
), counted AS (
    SELECT attribute, value, COUNT(*) AS applications, COUNT(*) FILTER (WHERE target = 1) AS defaults FROM grouped GROUP BY ALL
), shares AS (
    SELECT *, (applications - defaults + 0.5::DOUBLE) / SUM(applications - defaults) OVER (PARTITION BY attribute) AS g,
           (defaults + 0.5::DOUBLE) / SUM(defaults) OVER (PARTITION BY attribute) AS b FROM counted
)
SELECT attribute, value, applications, defaults, LN(g / b) AS weight_of_evidence,
       SUM((g - b) * LN(g / b)) OVER (PARTITION BY attribute) AS information_value
FROM shares
