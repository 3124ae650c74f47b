-- Observed (not transferred) holiday rows per distinct sales date, 0 when none.
WITH observed_per_date AS (
    SELECT date, count(*) AS n FROM holidays_events WHERE NOT transferred GROUP BY date
)
SELECT d.date, CAST(coalesce(h.n, 0) AS BIGINT) AS is_holiday
FROM (SELECT DISTINCT date FROM store_item_sales) d LEFT JOIN observed_per_date h ON h.date = d.date
