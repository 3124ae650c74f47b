-- Stored forecasts clipped at 0 and rounded half to even.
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
SELECT unit_id, date, model, target_07, prediction FROM processed
