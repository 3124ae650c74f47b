-- Rows, MAPE, median APE, WAPE and MAE of post-processed forecasts per model.
WITH processed AS (
    SELECT unit_id, date, model, target_07,
           round_even(CASE WHEN prediction < 0 THEN 0.0 ELSE prediction END, 0) + 0.0 AS prediction
    FROM forecast_log
),
scored AS (
    SELECT *, CASE WHEN target_07 = 0 THEN CASE WHEN prediction = 0 THEN 0.0 ELSE 1.0 END
                   ELSE abs(target_07 - prediction) / target_07 END AS ape
    FROM processed
)
SELECT model, count(*) AS rows, avg(ape) AS mape, median(ape) AS median_ape,
       sum(abs(target_07 - prediction)) / nullif(sum(target_07), 0) AS wape, avg(abs(target_07 - prediction)) AS mae
FROM scored GROUP BY model
