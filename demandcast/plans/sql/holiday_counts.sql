-- Observed holiday rows per locale and date.
SELECT locale_name, date, CAST(year(date) AS INTEGER) AS year, count(*) AS holidays
FROM holidays_events WHERE NOT transferred GROUP BY locale_name, date
