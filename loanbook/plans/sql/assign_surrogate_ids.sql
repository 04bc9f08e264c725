-- assign_surrogate_ids: appended to warehouse_from_feeds.sql
SELECT * FROM bureau_records
