-- fact_loan_applications: appended to warehouse_from_feeds.sql
SELECT * FROM fact_loan_applications
