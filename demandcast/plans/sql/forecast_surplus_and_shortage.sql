-- Units over- and under-supplied per model, store and perishability; equal log rows count once.
WITH ordered AS (
    SELECT model, CAST(split_part(unit_id, '_', 2) AS BIGINT) AS store_nbr, CAST(split_part(unit_id, '_', 1) AS BIGINT) AS item_nbr,
           target_07 AS a, round_even(greatest(prediction, 0), 0) AS p
    FROM (SELECT DISTINCT * FROM forecast_log)
)
SELECT o.model, o.store_nbr, pr.perishable, count(*) AS forecasts, sum(a) AS actual_units,
       sum(greatest(p - a, 0)) AS surplus_units, sum(greatest(a - p, 0)) AS shortage_units
FROM ordered o LEFT JOIN products pr ON pr.item_nbr = o.item_nbr
GROUP BY o.model, o.store_nbr, pr.perishable
