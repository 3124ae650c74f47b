-- Each store's tickets divided by those of its previous recorded day.
SELECT date, store_nbr,
       CAST(transactions AS DOUBLE) / nullif(lag(transactions) OVER (PARTITION BY store_nbr ORDER BY date), 0) AS transactions_change
FROM store_transactions
