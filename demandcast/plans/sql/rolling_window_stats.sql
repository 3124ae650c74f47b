-- Absolute change and trailing 7/14/21-row statistics of every sells series; NULL until the frame is full.
WITH sells_daily AS (
    SELECT unit_id, date, coalesce(sum(unit_sales), 0.0) AS unit_sales
    FROM sells WHERE unit_id IS NOT NULL GROUP BY unit_id, date
),
grid AS (
    SELECT u.unit_id, d.date, coalesce(s.unit_sales, 0.0) AS unit_sales
    FROM (SELECT DISTINCT unit_id FROM sells_daily) u
    CROSS JOIN (SELECT DISTINCT date FROM sells_daily) d
    LEFT JOIN sells_daily s ON s.unit_id = u.unit_id AND s.date = d.date
)
SELECT unit_id, date, unit_sales,
       abs(unit_sales - lag(unit_sales) OVER (PARTITION BY unit_id ORDER BY date)) AS abs_change,
       CASE WHEN count(*) OVER (PARTITION BY unit_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) = 7 THEN quantile_cont(unit_sales, 0.1) OVER (PARTITION BY unit_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) END AS unit_sales_roll_q10_w7,
       CASE WHEN count(*) OVER (PARTITION BY unit_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) = 7 THEN quantile_cont(unit_sales, 0.5) OVER (PARTITION BY unit_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) END AS unit_sales_roll_q50_w7,
       CASE WHEN count(*) OVER (PARTITION BY unit_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) = 7 THEN quantile_cont(unit_sales, 0.9) OVER (PARTITION BY unit_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) END AS unit_sales_roll_q90_w7,
       CASE WHEN count(*) OVER (PARTITION BY unit_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) = 7 THEN avg(unit_sales) OVER (PARTITION BY unit_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) END AS unit_sales_roll_mean_w7,
       CASE WHEN count(*) OVER (PARTITION BY unit_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) = 7 THEN avg(nullif(unit_sales, 0)) OVER (PARTITION BY unit_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) END AS non_zero_unit_sales_roll_mean_w7,
       CASE WHEN count(*) OVER (PARTITION BY unit_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) = 7 THEN stddev_samp(unit_sales) OVER (PARTITION BY unit_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) END AS unit_sales_roll_std_w7,
       CASE WHEN count(*) OVER (PARTITION BY unit_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) = 7 THEN sum(unit_sales * unit_sales) OVER (PARTITION BY unit_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) END AS unit_sales_roll_squared_sum_w7,
       CASE WHEN count(*) OVER (PARTITION BY unit_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) = 7 THEN avg(CASE WHEN unit_sales <> 0 THEN 1.0 ELSE 0.0 END) OVER (PARTITION BY unit_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) END AS unit_sales_roll_nonzero_prop_w7,
       CASE WHEN count(*) OVER (PARTITION BY unit_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) = 7 THEN 1.0 - avg(CASE WHEN unit_sales <> 0 THEN 1.0 ELSE 0.0 END) OVER (PARTITION BY unit_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) END AS unit_sales_roll_zero_prop_w7,
       CASE WHEN count(*) OVER (PARTITION BY unit_id ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) = 14 THEN quantile_cont(unit_sales, 0.1) OVER (PARTITION BY unit_id ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) END AS unit_sales_roll_q10_w14,
       CASE WHEN count(*) OVER (PARTITION BY unit_id ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) = 14 THEN quantile_cont(unit_sales, 0.5) OVER (PARTITION BY unit_id ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) END AS unit_sales_roll_q50_w14,
       CASE WHEN count(*) OVER (PARTITION BY unit_id ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) = 14 THEN quantile_cont(unit_sales, 0.9) OVER (PARTITION BY unit_id ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) END AS unit_sales_roll_q90_w14,
       CASE WHEN count(*) OVER (PARTITION BY unit_id ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) = 14 THEN avg(unit_sales) OVER (PARTITION BY unit_id ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) END AS unit_sales_roll_mean_w14,
       CASE WHEN count(*) OVER (PARTITION BY unit_id ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) = 14 THEN avg(nullif(unit_sales, 0)) OVER (PARTITION BY unit_id ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) END AS non_zero_unit_sales_roll_mean_w14,
       CASE WHEN count(*) OVER (PARTITION BY unit_id ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) = 14 THEN stddev_samp(unit_sales) OVER (PARTITION BY unit_id ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) END AS unit_sales_roll_std_w14,
       CASE WHEN count(*) OVER (PARTITION BY unit_id ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) = 14 THEN sum(unit_sales * unit_sales) OVER (PARTITION BY unit_id ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) END AS unit_sales_roll_squared_sum_w14,
       CASE WHEN count(*) OVER (PARTITION BY unit_id ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) = 14 THEN avg(CASE WHEN unit_sales <> 0 THEN 1.0 ELSE 0.0 END) OVER (PARTITION BY unit_id ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) END AS unit_sales_roll_nonzero_prop_w14,
       CASE WHEN count(*) OVER (PARTITION BY unit_id ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) = 14 THEN 1.0 - avg(CASE WHEN unit_sales <> 0 THEN 1.0 ELSE 0.0 END) OVER (PARTITION BY unit_id ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) END AS unit_sales_roll_zero_prop_w14,
       CASE WHEN count(*) OVER (PARTITION BY unit_id ORDER BY date ROWS BETWEEN 20 PRECEDING AND CURRENT ROW) = 21 THEN quantile_cont(unit_sales, 0.1) OVER (PARTITION BY unit_id ORDER BY date ROWS BETWEEN 20 PRECEDING AND CURRENT ROW) END AS unit_sales_roll_q10_w21,
       CASE WHEN count(*) OVER (PARTITION BY unit_id ORDER BY date ROWS BETWEEN 20 PRECEDING AND CURRENT ROW) = 21 THEN quantile_cont(unit_sales, 0.5) OVER (PARTITION BY unit_id ORDER BY date ROWS BETWEEN 20 PRECEDING AND CURRENT ROW) END AS unit_sales_roll_q50_w21,
       CASE WHEN count(*) OVER (PARTITION BY unit_id ORDER BY date ROWS BETWEEN 20 PRECEDING AND CURRENT ROW) = 21 THEN quantile_cont(unit_sales, 0.9) OVER (PARTITION BY unit_id ORDER BY date ROWS BETWEEN 20 PRECEDING AND CURRENT ROW) END AS unit_sales_roll_q90_w21,
       CASE WHEN count(*) OVER (PARTITION BY unit_id ORDER BY date ROWS BETWEEN 20 PRECEDING AND CURRENT ROW) = 21 THEN avg(unit_sales) OVER (PARTITION BY unit_id ORDER BY date ROWS BETWEEN 20 PRECEDING AND CURRENT ROW) END AS unit_sales_roll_mean_w21,
       CASE WHEN count(*) OVER (PARTITION BY unit_id ORDER BY date ROWS BETWEEN 20 PRECEDING AND CURRENT ROW) = 21 THEN avg(nullif(unit_sales, 0)) OVER (PARTITION BY unit_id ORDER BY date ROWS BETWEEN 20 PRECEDING AND CURRENT ROW) END AS non_zero_unit_sales_roll_mean_w21,
       CASE WHEN count(*) OVER (PARTITION BY unit_id ORDER BY date ROWS BETWEEN 20 PRECEDING AND CURRENT ROW) = 21 THEN stddev_samp(unit_sales) OVER (PARTITION BY unit_id ORDER BY date ROWS BETWEEN 20 PRECEDING AND CURRENT ROW) END AS unit_sales_roll_std_w21,
       CASE WHEN count(*) OVER (PARTITION BY unit_id ORDER BY date ROWS BETWEEN 20 PRECEDING AND CURRENT ROW) = 21 THEN sum(unit_sales * unit_sales) OVER (PARTITION BY unit_id ORDER BY date ROWS BETWEEN 20 PRECEDING AND CURRENT ROW) END AS unit_sales_roll_squared_sum_w21,
       CASE WHEN count(*) OVER (PARTITION BY unit_id ORDER BY date ROWS BETWEEN 20 PRECEDING AND CURRENT ROW) = 21 THEN avg(CASE WHEN unit_sales <> 0 THEN 1.0 ELSE 0.0 END) OVER (PARTITION BY unit_id ORDER BY date ROWS BETWEEN 20 PRECEDING AND CURRENT ROW) END AS unit_sales_roll_nonzero_prop_w21,
       CASE WHEN count(*) OVER (PARTITION BY unit_id ORDER BY date ROWS BETWEEN 20 PRECEDING AND CURRENT ROW) = 21 THEN 1.0 - avg(CASE WHEN unit_sales <> 0 THEN 1.0 ELSE 0.0 END) OVER (PARTITION BY unit_id ORDER BY date ROWS BETWEEN 20 PRECEDING AND CURRENT ROW) END AS unit_sales_roll_zero_prop_w21
FROM grid
