-- Lags 0..14 of every sells series and the ratios of consecutive lags.
WITH sells_daily AS (
    SELECT unit_id, date, coalesce(sum(unit_sales), 0.0) AS unit_sales
    FROM sells WHERE unit_id IS NOT NULL GROUP BY unit_id, date
),
grid AS (
    SELECT u.unit_id, d.date, coalesce(s.unit_sales, 0.0) AS unit_sales
    FROM (SELECT DISTINCT unit_id FROM sells_daily) u
    CROSS JOIN (SELECT DISTINCT date FROM sells_daily) d
    LEFT JOIN sells_daily s ON s.unit_id = u.unit_id AND s.date = d.date
),
lagged AS (
    SELECT unit_id, date, unit_sales AS unit_sales_lag0, lag(unit_sales, 1) OVER (PARTITION BY unit_id ORDER BY date) AS unit_sales_lag1, lag(unit_sales, 2) OVER (PARTITION BY unit_id ORDER BY date) AS unit_sales_lag2, lag(unit_sales, 3) OVER (PARTITION BY unit_id ORDER BY date) AS unit_sales_lag3, lag(unit_sales, 4) OVER (PARTITION BY unit_id ORDER BY date) AS unit_sales_lag4, lag(unit_sales, 5) OVER (PARTITION BY unit_id ORDER BY date) AS unit_sales_lag5, lag(unit_sales, 6) OVER (PARTITION BY unit_id ORDER BY date) AS unit_sales_lag6, lag(unit_sales, 7) OVER (PARTITION BY unit_id ORDER BY date) AS unit_sales_lag7, lag(unit_sales, 8) OVER (PARTITION BY unit_id ORDER BY date) AS unit_sales_lag8, lag(unit_sales, 9) OVER (PARTITION BY unit_id ORDER BY date) AS unit_sales_lag9, lag(unit_sales, 10) OVER (PARTITION BY unit_id ORDER BY date) AS unit_sales_lag10, lag(unit_sales, 11) OVER (PARTITION BY unit_id ORDER BY date) AS unit_sales_lag11, lag(unit_sales, 12) OVER (PARTITION BY unit_id ORDER BY date) AS unit_sales_lag12, lag(unit_sales, 13) OVER (PARTITION BY unit_id ORDER BY date) AS unit_sales_lag13, lag(unit_sales, 14) OVER (PARTITION BY unit_id ORDER BY date) AS unit_sales_lag14
    FROM grid
)
SELECT unit_id, date, unit_sales_lag0, unit_sales_lag1, unit_sales_lag2, unit_sales_lag3, unit_sales_lag4, unit_sales_lag5, unit_sales_lag6, unit_sales_lag7, unit_sales_lag8, unit_sales_lag9, unit_sales_lag10, unit_sales_lag11, unit_sales_lag12, unit_sales_lag13, unit_sales_lag14,
       CASE WHEN unit_sales_lag0 IS NULL OR unit_sales_lag1 IS NULL THEN NULL WHEN unit_sales_lag1 = 0 AND unit_sales_lag0 = 0 THEN 1.0 WHEN unit_sales_lag1 = 0 AND unit_sales_lag0 > 0 THEN 2.0 WHEN unit_sales_lag1 = 0 THEN NULL ELSE unit_sales_lag0 / unit_sales_lag1 END AS unit_sales_lag0_over_lag1,
       CASE WHEN unit_sales_lag1 IS NULL OR unit_sales_lag2 IS NULL THEN NULL WHEN unit_sales_lag2 = 0 AND unit_sales_lag1 = 0 THEN 1.0 WHEN unit_sales_lag2 = 0 AND unit_sales_lag1 > 0 THEN 2.0 WHEN unit_sales_lag2 = 0 THEN NULL ELSE unit_sales_lag1 / unit_sales_lag2 END AS unit_sales_lag1_over_lag2,
       CASE WHEN unit_sales_lag2 IS NULL OR unit_sales_lag3 IS NULL THEN NULL WHEN unit_sales_lag3 = 0 AND unit_sales_lag2 = 0 THEN 1.0 WHEN unit_sales_lag3 = 0 AND unit_sales_lag2 > 0 THEN 2.0 WHEN unit_sales_lag3 = 0 THEN NULL ELSE unit_sales_lag2 / unit_sales_lag3 END AS unit_sales_lag2_over_lag3,
       CASE WHEN unit_sales_lag3 IS NULL OR unit_sales_lag4 IS NULL THEN NULL WHEN unit_sales_lag4 = 0 AND unit_sales_lag3 = 0 THEN 1.0 WHEN unit_sales_lag4 = 0 AND unit_sales_lag3 > 0 THEN 2.0 WHEN unit_sales_lag4 = 0 THEN NULL ELSE unit_sales_lag3 / unit_sales_lag4 END AS unit_sales_lag3_over_lag4,
       CASE WHEN unit_sales_lag4 IS NULL OR unit_sales_lag5 IS NULL THEN NULL WHEN unit_sales_lag5 = 0 AND unit_sales_lag4 = 0 THEN 1.0 WHEN unit_sales_lag5 = 0 AND unit_sales_lag4 > 0 THEN 2.0 WHEN unit_sales_lag5 = 0 THEN NULL ELSE unit_sales_lag4 / unit_sales_lag5 END AS unit_sales_lag4_over_lag5,
       CASE WHEN unit_sales_lag5 IS NULL OR unit_sales_lag6 IS NULL THEN NULL WHEN unit_sales_lag6 = 0 AND unit_sales_lag5 = 0 THEN 1.0 WHEN unit_sales_lag6 = 0 AND unit_sales_lag5 > 0 THEN 2.0 WHEN unit_sales_lag6 = 0 THEN NULL ELSE unit_sales_lag5 / unit_sales_lag6 END AS unit_sales_lag5_over_lag6,
       CASE WHEN unit_sales_lag6 IS NULL OR unit_sales_lag7 IS NULL THEN NULL WHEN unit_sales_lag7 = 0 AND unit_sales_lag6 = 0 THEN 1.0 WHEN unit_sales_lag7 = 0 AND unit_sales_lag6 > 0 THEN 2.0 WHEN unit_sales_lag7 = 0 THEN NULL ELSE unit_sales_lag6 / unit_sales_lag7 END AS unit_sales_lag6_over_lag7,
       CASE WHEN unit_sales_lag7 IS NULL OR unit_sales_lag8 IS NULL THEN NULL WHEN unit_sales_lag8 = 0 AND unit_sales_lag7 = 0 THEN 1.0 WHEN unit_sales_lag8 = 0 AND unit_sales_lag7 > 0 THEN 2.0 WHEN unit_sales_lag8 = 0 THEN NULL ELSE unit_sales_lag7 / unit_sales_lag8 END AS unit_sales_lag7_over_lag8,
       CASE WHEN unit_sales_lag8 IS NULL OR unit_sales_lag9 IS NULL THEN NULL WHEN unit_sales_lag9 = 0 AND unit_sales_lag8 = 0 THEN 1.0 WHEN unit_sales_lag9 = 0 AND unit_sales_lag8 > 0 THEN 2.0 WHEN unit_sales_lag9 = 0 THEN NULL ELSE unit_sales_lag8 / unit_sales_lag9 END AS unit_sales_lag8_over_lag9,
       CASE WHEN unit_sales_lag9 IS NULL OR unit_sales_lag10 IS NULL THEN NULL WHEN unit_sales_lag10 = 0 AND unit_sales_lag9 = 0 THEN 1.0 WHEN unit_sales_lag10 = 0 AND unit_sales_lag9 > 0 THEN 2.0 WHEN unit_sales_lag10 = 0 THEN NULL ELSE unit_sales_lag9 / unit_sales_lag10 END AS unit_sales_lag9_over_lag10,
       CASE WHEN unit_sales_lag10 IS NULL OR unit_sales_lag11 IS NULL THEN NULL WHEN unit_sales_lag11 = 0 AND unit_sales_lag10 = 0 THEN 1.0 WHEN unit_sales_lag11 = 0 AND unit_sales_lag10 > 0 THEN 2.0 WHEN unit_sales_lag11 = 0 THEN NULL ELSE unit_sales_lag10 / unit_sales_lag11 END AS unit_sales_lag10_over_lag11,
       CASE WHEN unit_sales_lag11 IS NULL OR unit_sales_lag12 IS NULL THEN NULL WHEN unit_sales_lag12 = 0 AND unit_sales_lag11 = 0 THEN 1.0 WHEN unit_sales_lag12 = 0 AND unit_sales_lag11 > 0 THEN 2.0 WHEN unit_sales_lag12 = 0 THEN NULL ELSE unit_sales_lag11 / unit_sales_lag12 END AS unit_sales_lag11_over_lag12,
       CASE WHEN unit_sales_lag12 IS NULL OR unit_sales_lag13 IS NULL THEN NULL WHEN unit_sales_lag13 = 0 AND unit_sales_lag12 = 0 THEN 1.0 WHEN unit_sales_lag13 = 0 AND unit_sales_lag12 > 0 THEN 2.0 WHEN unit_sales_lag13 = 0 THEN NULL ELSE unit_sales_lag12 / unit_sales_lag13 END AS unit_sales_lag12_over_lag13,
       CASE WHEN unit_sales_lag13 IS NULL OR unit_sales_lag14 IS NULL THEN NULL WHEN unit_sales_lag14 = 0 AND unit_sales_lag13 = 0 THEN 1.0 WHEN unit_sales_lag14 = 0 AND unit_sales_lag13 > 0 THEN 2.0 WHEN unit_sales_lag14 = 0 THEN NULL ELSE unit_sales_lag13 / unit_sales_lag14 END AS unit_sales_lag13_over_lag14
FROM lagged
