-- Statistics and exact deciles of unit sales over the current records.
WITH current_records AS (
    SELECT * FROM store_item_sales
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) = 1
)
SELECT count(unit_sales) AS count,
       avg(unit_sales) AS mean,
       stddev_samp(unit_sales) AS std,
       min(unit_sales) AS min,
       quantile_cont(unit_sales, 0.1) AS p10,
       quantile_cont(unit_sales, 0.2) AS p20,
       quantile_cont(unit_sales, 0.3) AS p30,
       quantile_cont(unit_sales, 0.4) AS p40,
       quantile_cont(unit_sales, 0.5) AS p50,
       quantile_cont(unit_sales, 0.6) AS p60,
       quantile_cont(unit_sales, 0.7) AS p70,
       quantile_cont(unit_sales, 0.8) AS p80,
       quantile_cont(unit_sales, 0.9) AS p90,
       max(unit_sales) AS max
FROM current_records
