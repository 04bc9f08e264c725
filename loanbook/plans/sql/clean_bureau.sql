-- clean_bureau: appended to warehouse_from_feeds.sql
SELECT * FROM clean_bureau
