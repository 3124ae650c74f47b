-- Accuracy of stored forecasts per model and date, against the current sales history.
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
daily AS (SELECT unit_id, date, sum(unit_sales) AS units FROM selection_input GROUP BY ALL),
compared AS (
    SELECT f.model, f.date, coalesce(d.units, 0) AS a, round_even(greatest(f.prediction, 0), 0) AS p
    FROM (SELECT DISTINCT * FROM forecast_log) f LEFT JOIN daily d ON d.unit_id = f.unit_id AND d.date = f.date
    WHERE f.date IN (SELECT date FROM selection_input)
)
SELECT model, date, count(*) AS forecasts, sum(a) AS actual_units, sum(p) AS forecast_units,
       CASE WHEN sum(a) <> 0 THEN sum(abs(a - p)) / sum(a) END AS wape
FROM compared GROUP BY model, date
