-- uses: user_yearly_balances
WITH balances AS (
    SELECT years.year, user_id, arg_max(balance_sat, b.year)::HUGEINT AS balance
    FROM (SELECT DISTINCT year FROM user_yearly_balances) years JOIN user_yearly_balances b ON b.year <= years.year
    GROUP BY ALL
),
holders AS (
    SELECT *, row_number() OVER (PARTITION BY year ORDER BY balance) AS i, count(*) OVER (PARTITION BY year) AS n
    FROM balances
    WHERE balance > 0
)
SELECT
    year, n AS n_holders, sum(balance)::BIGINT AS total_sat,
    sum((2 * i - n - 1) * balance) / (n * sum(balance)) AS gini,
    sum(balance) FILTER (i > n - ceil(n / 100)) / sum(balance) AS top_share
FROM holders
GROUP BY year, n
