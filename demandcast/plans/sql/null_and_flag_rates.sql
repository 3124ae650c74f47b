-- Share of NULLs per column and of true values per boolean column.
WITH current_records AS (
    SELECT * FROM store_item_sales
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) = 1
)
SELECT 'store_item_sales' AS table_name, 'id' AS column_name, count(*) AS rows, CAST(count(*) - count(id) AS DOUBLE) / count(*) AS null_share, CAST(NULL AS DOUBLE) AS true_share FROM current_records
UNION ALL
SELECT 'store_item_sales' AS table_name, 'date' AS column_name, count(*) AS rows, CAST(count(*) - count(date) AS DOUBLE) / count(*) AS null_share, CAST(NULL AS DOUBLE) AS true_share FROM current_records
UNION ALL
SELECT 'store_item_sales' AS table_name, 'store_nbr' AS column_name, count(*) AS rows, CAST(count(*) - count(store_nbr) AS DOUBLE) / count(*) AS null_share, CAST(NULL AS DOUBLE) AS true_share FROM current_records
UNION ALL
SELECT 'store_item_sales' AS table_name, 'item_nbr' AS column_name, count(*) AS rows, CAST(count(*) - count(item_nbr) AS DOUBLE) / count(*) AS null_share, CAST(NULL AS DOUBLE) AS true_share FROM current_records
UNION ALL
SELECT 'store_item_sales' AS table_name, 'unit_sales' AS column_name, count(*) AS rows, CAST(count(*) - count(unit_sales) AS DOUBLE) / count(*) AS null_share, CAST(NULL AS DOUBLE) AS true_share FROM current_records
UNION ALL
SELECT 'store_item_sales' AS table_name, 'onpromotion' AS column_name, count(*) AS rows, CAST(count(*) - count(onpromotion) AS DOUBLE) / count(*) AS null_share, CAST(sum(CAST(onpromotion AS INTEGER)) AS DOUBLE) / nullif(count(onpromotion), 0) AS true_share FROM current_records
UNION ALL
SELECT 'store_item_sales' AS table_name, 'loaded_at' AS column_name, count(*) AS rows, CAST(count(*) - count(loaded_at) AS DOUBLE) / count(*) AS null_share, CAST(NULL AS DOUBLE) AS true_share FROM current_records
UNION ALL
SELECT 'store_transactions' AS table_name, 'date' AS column_name, count(*) AS rows, CAST(count(*) - count(date) AS DOUBLE) / count(*) AS null_share, CAST(NULL AS DOUBLE) AS true_share FROM store_transactions
UNION ALL
SELECT 'store_transactions' AS table_name, 'store_nbr' AS column_name, count(*) AS rows, CAST(count(*) - count(store_nbr) AS DOUBLE) / count(*) AS null_share, CAST(NULL AS DOUBLE) AS true_share FROM store_transactions
UNION ALL
SELECT 'store_transactions' AS table_name, 'transactions' AS column_name, count(*) AS rows, CAST(count(*) - count(transactions) AS DOUBLE) / count(*) AS null_share, CAST(NULL AS DOUBLE) AS true_share FROM store_transactions
UNION ALL
SELECT 'holidays_events' AS table_name, 'date' AS column_name, count(*) AS rows, CAST(count(*) - count(date) AS DOUBLE) / count(*) AS null_share, CAST(NULL AS DOUBLE) AS true_share FROM holidays_events
UNION ALL
SELECT 'holidays_events' AS table_name, 'type' AS column_name, count(*) AS rows, CAST(count(*) - count(type) AS DOUBLE) / count(*) AS null_share, CAST(NULL AS DOUBLE) AS true_share FROM holidays_events
UNION ALL
SELECT 'holidays_events' AS table_name, 'locale' AS column_name, count(*) AS rows, CAST(count(*) - count(locale) AS DOUBLE) / count(*) AS null_share, CAST(NULL AS DOUBLE) AS true_share FROM holidays_events
UNION ALL
SELECT 'holidays_events' AS table_name, 'locale_name' AS column_name, count(*) AS rows, CAST(count(*) - count(locale_name) AS DOUBLE) / count(*) AS null_share, CAST(NULL AS DOUBLE) AS true_share FROM holidays_events
UNION ALL
SELECT 'holidays_events' AS table_name, 'description' AS column_name, count(*) AS rows, CAST(count(*) - count(description) AS DOUBLE) / count(*) AS null_share, CAST(NULL AS DOUBLE) AS true_share FROM holidays_events
UNION ALL
SELECT 'holidays_events' AS table_name, 'transferred' AS column_name, count(*) AS rows, CAST(count(*) - count(transferred) AS DOUBLE) / count(*) AS null_share, CAST(sum(CAST(transferred AS INTEGER)) AS DOUBLE) / nullif(count(transferred), 0) AS true_share FROM holidays_events
