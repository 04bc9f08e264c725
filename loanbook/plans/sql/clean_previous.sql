-- clean_previous: appended to warehouse_from_feeds.sql
SELECT * FROM clean_previous
