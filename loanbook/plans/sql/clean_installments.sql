-- clean_installments: appended to warehouse_from_feeds.sql
SELECT * FROM clean_installments
