-- Rows of the series that are regular, dense and recent.
WITH current_records AS (
    SELECT * FROM store_item_sales
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) = 1
),
selection_input AS (
    SELECT CAST(item_nbr AS VARCHAR) || '_' || CAST(store_nbr AS VARCHAR) AS unit_id,
           item_nbr, store_nbr, date, unit_sales, onpromotion
    FROM current_records
    WHERE item_nbr IS NOT NULL AND unit_sales IS NOT NULL AND unit_sales >= 0
),
overall AS (SELECT count(DISTINCT date) AS n_dates, max(date) AS last_day FROM selection_input),
per_unit AS (
    SELECT unit_id, count(DISTINCT date) AS sale_days, min(date) AS first_date, max(date) AS last_date
    FROM selection_input GROUP BY unit_id
),
profile AS (
    SELECT unit_id, sale_days, first_date, last_date,
           CAST(CASE WHEN sale_days > 1 THEN (last_date - first_date) / (sale_days - 1) END AS DOUBLE) AS mean_gap,
           CAST(sale_days / n_dates AS DOUBLE) AS presence,
           CAST(last_day - last_date AS INTEGER) AS recency
    FROM per_unit, overall
),
selected AS (
    SELECT * FROM selection_input
    WHERE unit_id IN (SELECT unit_id FROM profile WHERE mean_gap <= 2 AND presence > 0.9 AND recency < 91)
)
SELECT unit_id, item_nbr, store_nbr, date, unit_sales, onpromotion FROM selected
