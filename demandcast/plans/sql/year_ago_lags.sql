-- Values 358..372 rows back of every sells series.
WITH sells_daily AS (
    SELECT unit_id, date, coalesce(sum(unit_sales), 0.0) AS unit_sales
    FROM sells WHERE unit_id IS NOT NULL GROUP BY unit_id, date
),
grid AS (
    SELECT u.unit_id, d.date, coalesce(s.unit_sales, 0.0) AS unit_sales
    FROM (SELECT DISTINCT unit_id FROM sells_daily) u
    CROSS JOIN (SELECT DISTINCT date FROM sells_daily) d
    LEFT JOIN sells_daily s ON s.unit_id = u.unit_id AND s.date = d.date
)
SELECT unit_id, date, lag(unit_sales, 358) OVER (PARTITION BY unit_id ORDER BY date) AS unit_sales_y_ago_lag358, lag(unit_sales, 359) OVER (PARTITION BY unit_id ORDER BY date) AS unit_sales_y_ago_lag359, lag(unit_sales, 360) OVER (PARTITION BY unit_id ORDER BY date) AS unit_sales_y_ago_lag360, lag(unit_sales, 361) OVER (PARTITION BY unit_id ORDER BY date) AS unit_sales_y_ago_lag361, lag(unit_sales, 362) OVER (PARTITION BY unit_id ORDER BY date) AS unit_sales_y_ago_lag362, lag(unit_sales, 363) OVER (PARTITION BY unit_id ORDER BY date) AS unit_sales_y_ago_lag363, lag(unit_sales, 364) OVER (PARTITION BY unit_id ORDER BY date) AS unit_sales_y_ago_lag364, lag(unit_sales, 365) OVER (PARTITION BY unit_id ORDER BY date) AS unit_sales_y_ago_lag365, lag(unit_sales, 366) OVER (PARTITION BY unit_id ORDER BY date) AS unit_sales_y_ago_lag366, lag(unit_sales, 367) OVER (PARTITION BY unit_id ORDER BY date) AS unit_sales_y_ago_lag367, lag(unit_sales, 368) OVER (PARTITION BY unit_id ORDER BY date) AS unit_sales_y_ago_lag368, lag(unit_sales, 369) OVER (PARTITION BY unit_id ORDER BY date) AS unit_sales_y_ago_lag369, lag(unit_sales, 370) OVER (PARTITION BY unit_id ORDER BY date) AS unit_sales_y_ago_lag370, lag(unit_sales, 371) OVER (PARTITION BY unit_id ORDER BY date) AS unit_sales_y_ago_lag371, lag(unit_sales, 372) OVER (PARTITION BY unit_id ORDER BY date) AS unit_sales_y_ago_lag372
FROM grid
