-- dim_credit_profile: appended to warehouse_from_feeds.sql
SELECT * FROM dim_credit_profile
