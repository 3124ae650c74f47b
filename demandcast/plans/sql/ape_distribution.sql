-- Count, MAPE, std, min, exact deciles and max of post-processed row errors per model.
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
SELECT model, count(ape) AS count,
       avg(ape) AS mean,
       stddev_samp(ape) AS std,
       min(ape) AS min,
       quantile_cont(ape, 0.1) AS p10,
       quantile_cont(ape, 0.2) AS p20,
       quantile_cont(ape, 0.3) AS p30,
       quantile_cont(ape, 0.4) AS p40,
       quantile_cont(ape, 0.5) AS p50,
       quantile_cont(ape, 0.6) AS p60,
       quantile_cont(ape, 0.7) AS p70,
       quantile_cont(ape, 0.8) AS p80,
       quantile_cont(ape, 0.9) AS p90,
       max(ape) AS max
FROM scored GROUP BY model
