-- dim_employment: appended to warehouse_from_feeds.sql
SELECT * FROM dim_employment
