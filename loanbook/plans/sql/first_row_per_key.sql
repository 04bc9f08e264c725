-- first_row_per_key: appended to warehouse_from_feeds.sql
SELECT * FROM winners
