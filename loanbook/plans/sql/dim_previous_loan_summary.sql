-- dim_previous_loan_summary: appended to warehouse_from_feeds.sql
SELECT * FROM dim_previous_loan_summary
