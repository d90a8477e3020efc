-- uses: dated_transactions
WITH spends AS (
    SELECT spent.year, spent.month, value_sat, greatest(spent.tx_date - made.tx_date, 0) AS age
    FROM (SELECT DISTINCT * FROM tx_inputs) i
    JOIN dated_transactions spent ON spent.tx_id = i.tx_id
    JOIN dated_transactions made ON made.tx_id = i.prev_tx_id
)
SELECT
    year, month, count(*) AS n_spent, count(*) FILTER (age > 365) AS n_over_year,
    list(age ORDER BY age)[(count(*) + 1) // 2]::INT AS median_days,
    sum(age::HUGEINT * value_sat) / 100000000 AS coin_days
FROM spends
GROUP BY year, month
