-- WAPE, strict median APE (x/0 infinite, any 0/0 gives NULL) and MAE of raw forecasts per model.
WITH errs AS (
    SELECT model, target_07 AS a, prediction AS p,
           CASE WHEN target_07 = 0 THEN CAST('inf' AS DOUBLE) ELSE abs(target_07 - prediction) / target_07 END AS e,
           target_07 = 0 AND prediction = 0 AS undefined
    FROM forecast_log
),
ranked AS (SELECT model, list_sort(list(e)) AS es, count(*) AS n FROM errs GROUP BY model)
SELECT e.model, sum(abs(a - p)) / nullif(sum(a), 0) AS wape,
       CASE WHEN bool_or(undefined) THEN NULL
            ELSE (any_value(r.es)[(any_value(r.n) + 1) // 2] + any_value(r.es)[any_value(r.n) // 2 + 1]) / 2 END AS median_ape,
       avg(abs(a - p)) AS mae
FROM errs e JOIN ranked r ON r.model = e.model
GROUP BY e.model
