-- All stored forecasts of the five series ranked first by md5 of the seed and the series key.
WITH chosen AS (
    SELECT unit_id FROM (SELECT DISTINCT unit_id FROM forecast_log WHERE unit_id IS NOT NULL)
    ORDER BY md5('42:' || unit_id), unit_id LIMIT 5
)
SELECT unit_id, date, model, target_07, prediction FROM forecast_log WHERE unit_id IN (SELECT unit_id FROM chosen)
