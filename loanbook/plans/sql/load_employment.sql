-- load_employment: appended to warehouse_from_feeds.sql
SELECT * FROM employment
