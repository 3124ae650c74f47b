-- First and last date, distinct dates and rows of every dated table.
SELECT 'store_item_sales' AS table_name, min(date) AS first_date, max(date) AS last_date, count(DISTINCT date) AS dates, count(*) AS rows FROM store_item_sales
UNION ALL
SELECT 'sells' AS table_name, min(date) AS first_date, max(date) AS last_date, count(DISTINCT date) AS dates, count(*) AS rows FROM sells
UNION ALL
SELECT 'store_transactions' AS table_name, min(date) AS first_date, max(date) AS last_date, count(DISTINCT date) AS dates, count(*) AS rows FROM store_transactions
UNION ALL
SELECT 'oil_prices' AS table_name, min(date) AS first_date, max(date) AS last_date, count(DISTINCT date) AS dates, count(*) AS rows FROM oil_prices
UNION ALL
SELECT 'holidays_events' AS table_name, min(date) AS first_date, max(date) AS last_date, count(DISTINCT date) AS dates, count(*) AS rows FROM holidays_events
