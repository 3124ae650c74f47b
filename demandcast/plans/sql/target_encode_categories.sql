-- Smoothed target encodings of family, city, state and type learnt before 2016-08-15.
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
panel_units AS (SELECT DISTINCT unit_id, item_nbr, store_nbr FROM selected),
panel_dates AS (SELECT DISTINCT date FROM selected),
selected_daily AS (
    SELECT unit_id, date, sum(unit_sales) AS unit_sales, bool_or(coalesce(onpromotion, false)) AS promo
    FROM selected GROUP BY unit_id, date
),
panel AS (
    SELECT u.unit_id, u.item_nbr, u.store_nbr, d.date, coalesce(s.unit_sales, 0.0) AS unit_sales,
           CASE WHEN s.promo THEN 1 ELSE 0 END AS onpromotion
    FROM panel_units u CROSS JOIN panel_dates d
    LEFT JOIN selected_daily s ON s.unit_id = u.unit_id AND s.date = d.date
),
enriched AS (
    SELECT p.*, pr.family, pr.class, st.city, st.state, st.type, st.cluster,
           CAST(coalesce(h.n, 0) AS BIGINT) AS is_holiday
    FROM panel p
    JOIN stores st ON st.store_nbr = p.store_nbr
    LEFT JOIN products pr ON pr.item_nbr = p.item_nbr
    LEFT JOIN (SELECT date, count(*) AS n FROM holidays_events WHERE NOT transferred GROUP BY date) h
      ON h.date = p.date
),
training AS (SELECT * FROM enriched WHERE date < DATE '2016-08-15'),
prior AS (SELECT avg(unit_sales) AS prior FROM training)
SELECT 'family' AS column_name, CAST(family AS VARCHAR) AS category, false AS unseen, count(*) AS rows,
       CASE WHEN count(*) = 1 THEN any_value(prior) ELSE (sum(unit_sales) + any_value(prior)) / (count(*) + 1) END AS encoding
FROM training, prior GROUP BY CAST(family AS VARCHAR)
UNION ALL
SELECT 'family', NULL, true, 0, prior FROM prior
UNION ALL
SELECT 'city' AS column_name, CAST(city AS VARCHAR) AS category, false AS unseen, count(*) AS rows,
       CASE WHEN count(*) = 1 THEN any_value(prior) ELSE (sum(unit_sales) + any_value(prior)) / (count(*) + 1) END AS encoding
FROM training, prior GROUP BY CAST(city AS VARCHAR)
UNION ALL
SELECT 'city', NULL, true, 0, prior FROM prior
UNION ALL
SELECT 'state' AS column_name, CAST(state AS VARCHAR) AS category, false AS unseen, count(*) AS rows,
       CASE WHEN count(*) = 1 THEN any_value(prior) ELSE (sum(unit_sales) + any_value(prior)) / (count(*) + 1) END AS encoding
FROM training, prior GROUP BY CAST(state AS VARCHAR)
UNION ALL
SELECT 'state', NULL, true, 0, prior FROM prior
UNION ALL
SELECT 'type' AS column_name, CAST(type AS VARCHAR) AS category, false AS unseen, count(*) AS rows,
       CASE WHEN count(*) = 1 THEN any_value(prior) ELSE (sum(unit_sales) + any_value(prior)) / (count(*) + 1) END AS encoding
FROM training, prior GROUP BY CAST(type AS VARCHAR)
UNION ALL
SELECT 'type', NULL, true, 0, prior FROM prior
