-- Current record of every id: its newest arrival, without id and arrival time.
WITH current_records AS (
    SELECT * FROM store_item_sales
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) = 1
)
SELECT date, store_nbr, item_nbr, unit_sales, onpromotion FROM current_records
