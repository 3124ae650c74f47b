-- Previous sale date and gap in days for every distinct sale day of every series.
WITH current_records AS (
    SELECT * FROM store_item_sales
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) = 1
),
selection_input AS (
    SELECT CAST(item_nbr AS VARCHAR) || '_' || CAST(store_nbr AS VARCHAR) AS unit_id,
           item_nbr, store_nbr, date, unit_sales, onpromotion
    FROM current_records
    WHERE item_nbr IS NOT NULL AND unit_sales IS NOT NULL AND unit_sales >= 0
)
SELECT unit_id, date, lag(date) OVER (PARTITION BY unit_id ORDER BY date) AS previous_sell,
       CAST(date - lag(date) OVER (PARTITION BY unit_id ORDER BY date) AS INTEGER) AS date_delta
FROM (SELECT DISTINCT unit_id, date FROM selection_input)
