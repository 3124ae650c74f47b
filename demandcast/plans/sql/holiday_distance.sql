-- Days to the nearest observed holiday on or after, and since the one on or before, each sales date.
WITH holiday_days AS (SELECT DISTINCT date FROM holidays_events WHERE NOT transferred),
sale_days AS (SELECT DISTINCT date FROM store_item_sales)
SELECT s.date,
       CAST((SELECT min(h.date) FROM holiday_days h WHERE h.date >= s.date) - s.date AS INTEGER) AS d_to_holiday_future,
       CAST(s.date - (SELECT max(h.date) FROM holiday_days h WHERE h.date <= s.date) AS INTEGER) AS d_to_holiday_past
FROM sale_days s
