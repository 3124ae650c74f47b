-- Calendar parts (weekday Monday = 0, ISO week) and their sine/cosine encodings per distinct date of sells.
SELECT date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(isodow(date) - 1 AS INTEGER) AS dayofweek, CAST(day(date) AS INTEGER) AS day,
       CAST(dayofyear(date) AS INTEGER) AS dayofyear, CAST(week(date) AS INTEGER) AS week,
       sin((isodow(date) - 1) * (2 * pi() / 7)) + 0.0 AS dayofweek_sin,
       cos((isodow(date) - 1) * (2 * pi() / 7)) + 0.0 AS dayofweek_cos,
       sin((day(date)) * (2 * pi() / 31)) + 0.0 AS day_sin,
       cos((day(date)) * (2 * pi() / 31)) + 0.0 AS day_cos,
       sin((dayofyear(date)) * (2 * pi() / 365)) + 0.0 AS dayofyear_sin,
       cos((dayofyear(date)) * (2 * pi() / 365)) + 0.0 AS dayofyear_cos,
       sin((week(date)) * (2 * pi() / 52)) + 0.0 AS week_sin,
       cos((week(date)) * (2 * pi() / 52)) + 0.0 AS week_cos,
       sin((month(date)) * (2 * pi() / 12)) + 0.0 AS month_sin,
       cos((month(date)) * (2 * pi() / 12)) + 0.0 AS month_cos
FROM (SELECT DISTINCT date FROM sells)
