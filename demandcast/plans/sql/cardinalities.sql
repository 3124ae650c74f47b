-- Current records, items, stores, item-store series and product families.
WITH current_records AS (
    SELECT * FROM store_item_sales
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) = 1
)
SELECT count(*) AS records,
       count(DISTINCT item_nbr) AS items,
       count(DISTINCT store_nbr) AS stores,
       count(DISTINCT CASE WHEN item_nbr IS NOT NULL THEN (item_nbr, store_nbr) END) AS series,
       (SELECT count(DISTINCT family) FROM products) AS families
FROM current_records
