-- education_options: appended to warehouse_from_feeds.sql
SELECT DISTINCT education FROM dim_borrowers WHERE education IS NOT NULL ORDER BY education
