-- uses: classify_transactions
SELECT
    year, in_addr, count(*) AS n_tx, sum(usd) AS total_usd, max(usd) AS max_usd,
    row_number() OVER (PARTITION BY year ORDER BY round(sum(usd), 6) DESC, in_addr) AS addr_rank
FROM classify_transactions
WHERE class_name = 'Big Fish' AND in_addr IS NOT NULL
GROUP BY year, in_addr
