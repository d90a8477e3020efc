-- uses: dated_movements, dated_transactions
WITH balances AS (
    SELECT years.year, addr_id, sum(received - spent)::BIGINT AS balance_sat
    FROM (SELECT DISTINCT year FROM dated_transactions) years JOIN dated_movements m ON m.year <= years.year
    GROUP BY ALL
)
SELECT
    year, addr_id,
    (row_number() OVER (PARTITION BY year ORDER BY balance_sat DESC, addr_id))::INT AS addr_rank,
    balance_sat
FROM balances
WHERE balance_sat > 0
QUALIFY addr_rank <= 100
