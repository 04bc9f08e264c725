-- load_previous_loans: appended to warehouse_from_feeds.sql
SELECT * FROM previous_loans
