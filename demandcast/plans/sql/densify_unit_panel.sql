-- Every series of sells on every date present, 0 where it has no row.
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
SELECT unit_id, date, unit_sales FROM grid
