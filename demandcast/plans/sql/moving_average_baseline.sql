-- A 7-row trailing mean scored as the 7-row-ahead forecast of every selected-input series.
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
daily AS (SELECT unit_id, date, sum(unit_sales) AS unit_sales FROM selection_input GROUP BY unit_id, date),
grid AS (
    SELECT u.unit_id, d.date, coalesce(s.unit_sales, 0.0) AS unit_sales
    FROM (SELECT DISTINCT unit_id FROM daily) u CROSS JOIN (SELECT DISTINCT date FROM daily) d
    LEFT JOIN daily s ON s.unit_id = u.unit_id AND s.date = d.date
),
scored AS (
    SELECT CASE WHEN count(*) OVER (PARTITION BY unit_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) = 7 THEN avg(unit_sales) OVER (PARTITION BY unit_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) END AS f,
           lead(unit_sales, 7) OVER (PARTITION BY unit_id ORDER BY date) AS a
    FROM grid
)
SELECT count(*) AS rows_scored, sum(abs(a - f)) / nullif(sum(a), 0) AS wape, avg(abs(a - f)) AS mae
FROM scored WHERE f IS NOT NULL AND a IS NOT NULL
