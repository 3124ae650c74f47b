-- WAPE of post-processed forecasts per forecast month and model.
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
SELECT CAST(month(date) AS INTEGER) AS month, model, count(*) AS rows,
       sum(abs(target_07 - prediction)) / nullif(sum(target_07), 0) AS wape
FROM scored GROUP BY 1, 2
