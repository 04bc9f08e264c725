-- clean_application: appended to warehouse_from_feeds.sql
SELECT * FROM clean_app
