-- Current records that cannot be used, with the first reason that applies.
WITH current_records AS (
    SELECT * FROM store_item_sales
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) = 1
),
flagged AS (
    SELECT c.id,
           CASE WHEN c.item_nbr IS NULL THEN 'null_item'
                WHEN c.unit_sales IS NULL THEN 'null_sales'
                WHEN c.store_nbr NOT IN (SELECT store_nbr FROM stores) THEN 'unknown_store'
                WHEN count(*) OVER (PARTITION BY c.item_nbr, c.store_nbr, c.date) > 1 THEN 'repeated_day'
           END AS reason
    FROM current_records c
)
SELECT id, reason FROM flagged WHERE reason IS NOT NULL
