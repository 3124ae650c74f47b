-- Runs of open days on which a stable series sold nothing, found by listing every open day.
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
),
sold AS (
    SELECT unit_id, item_nbr, store_nbr, date, sum(unit_sales) AS units
    FROM selected GROUP BY ALL HAVING sum(unit_sales) > 0
),
first_sold AS (SELECT unit_id, item_nbr, store_nbr, min(date) AS first_day FROM sold GROUP BY ALL),
opened AS (SELECT DISTINCT store_nbr, date FROM store_transactions),
unsold AS (
    SELECT f.unit_id, f.item_nbr, f.store_nbr, o.date
    FROM first_sold f JOIN opened o ON o.store_nbr = f.store_nbr AND o.date > f.first_day
    ANTI JOIN sold s ON s.unit_id = f.unit_id AND s.date = o.date
),
usual AS (
    SELECT unit_id, date, avg(units) OVER (PARTITION BY unit_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS usual_units,
           max(date) OVER (PARTITION BY unit_id) AS last_sold
    FROM sold
)
SELECT u.unit_id, u.item_nbr, u.store_nbr, min(u.date) AS first_date, max(u.date) AS last_date, count(*) AS open_days,
       s.date = s.last_sold AS ongoing, s.usual_units, count(*) * s.usual_units AS lost_units
FROM unsold u ASOF JOIN usual s ON u.unit_id = s.unit_id AND u.date > s.date
GROUP BY u.unit_id, u.item_nbr, u.store_nbr, s.date, s.last_sold, s.usual_units
