-- Observed holidays that apply to each store on each sales date: national ones, and those of its state or city.
SELECT s.store_nbr, d.date, count(h.date) AS is_holiday
FROM stores s CROSS JOIN (SELECT DISTINCT date FROM store_item_sales) d
LEFT JOIN holidays_events h ON h.date = d.date AND NOT h.transferred AND (
    h.locale = 'National'
    OR (h.locale = 'Regional' AND lower(trim(h.locale_name)) = lower(trim(s.state)))
    OR (h.locale = 'Local' AND lower(trim(h.locale_name)) = lower(trim(s.city)))
)
GROUP BY s.store_nbr, d.date
