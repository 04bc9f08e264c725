-- load_borrowers: appended to warehouse_from_feeds.sql
SELECT * FROM borrowers
