-- Number of keys (item, store, date) having each row count, over the feed as delivered.
SELECT multiplicity, count(*) AS keys
FROM (SELECT count(*) AS multiplicity FROM store_item_sales GROUP BY item_nbr, store_nbr, date)
GROUP BY multiplicity
