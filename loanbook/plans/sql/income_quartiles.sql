-- income_quartiles: appended to warehouse_from_feeds.sql
SELECT * FROM income_quartiles
