-- 50 equal-width bins of mean gap, presence and recency: lower edge, count and share.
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
vals AS (
    SELECT 'mean_gap' AS metric, CAST(mean_gap AS DOUBLE) AS x FROM profile WHERE mean_gap IS NOT NULL
    UNION ALL
    SELECT 'presence' AS metric, CAST(presence AS DOUBLE) AS x FROM profile WHERE presence IS NOT NULL
    UNION ALL
    SELECT 'recency' AS metric, CAST(recency AS DOUBLE) AS x FROM profile WHERE recency IS NOT NULL
),
bounds AS (SELECT metric, min(x) AS lo, max(x) AS hi, count(*) AS n FROM vals GROUP BY metric),
binned AS (
    SELECT v.metric, b.lo, b.n, (b.hi - b.lo) / 50 AS width,
           CAST(CASE WHEN b.hi = b.lo THEN 1 ELSE least(floor((v.x - b.lo) / ((b.hi - b.lo) / 50)) + 1, 50) END AS INTEGER) AS bin
    FROM vals v JOIN bounds b USING (metric)
)
SELECT metric, bin, any_value(lo) + (bin - 1) * any_value(width) AS lower, count(*) AS units,
       CAST(count(*) AS DOUBLE) / any_value(n) AS share
FROM binned GROUP BY metric, bin
