-- Daily total per series and date of sells; NULL values ignored, all-NULL days give 0.
SELECT unit_id, date, coalesce(sum(unit_sales), 0.0) AS unit_sales
FROM sells WHERE unit_id IS NOT NULL GROUP BY unit_id, date
