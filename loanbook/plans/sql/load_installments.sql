-- load_installments: appended to warehouse_from_feeds.sql
SELECT * FROM installments
