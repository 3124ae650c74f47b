-- Per model, the medians across months of monthly WAPE and monthly median APE.
WITH processed AS (
    SELECT unit_id, date, model, target_07,
           round_even(CASE WHEN prediction < 0 THEN 0.0 ELSE prediction END, 0) + 0.0 AS prediction
    FROM forecast_log
),
scored AS (
    SELECT *, CASE WHEN target_07 = 0 THEN CASE WHEN prediction = 0 THEN 0.0 ELSE 1.0 END
                   ELSE abs(target_07 - prediction) / target_07 END AS ape
    FROM processed
),
monthly AS (
    SELECT month(date) AS month, model,
           sum(abs(target_07 - prediction)) / nullif(sum(target_07), 0) AS wape, median(ape) AS median_ape
    FROM scored GROUP BY 1, 2
)
SELECT model, count(*) AS months, median(wape) AS median_wape, median(median_ape) AS median_median_ape
FROM monthly GROUP BY model
