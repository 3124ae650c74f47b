-- Ticket statistics with quartiles for all stores (store_nbr NULL) and per store.
SELECT store_nbr, count(transactions) AS count,
       avg(transactions) AS mean,
       stddev_samp(transactions) AS std,
       min(transactions) AS min,
       quantile_cont(transactions, 0.25) AS p25,
       quantile_cont(transactions, 0.5) AS p50,
       quantile_cont(transactions, 0.75) AS p75,
       max(transactions) AS max
FROM store_transactions GROUP BY ROLLUP (store_nbr)
