-- dim_borrowers: appended to warehouse_from_feeds.sql
SELECT * FROM dim_borrowers
