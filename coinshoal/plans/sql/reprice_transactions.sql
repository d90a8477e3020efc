-- uses: condense_transactions, netted_transactions, parse_price_lines
WITH quotes AS (
    SELECT price_date, adj_close FROM parse_price_lines
    UNION
    SELECT price_date, adj_close FROM price_book ANTI JOIN parse_price_lines USING (price_date) WHERE adj_close IS NOT NULL
),
days AS (
    SELECT *, coalesce(
        (SELECT adj_close FROM quotes WHERE price_date = make_date(year, month, day)),
        (SELECT arg_min(adj_close, price_date) FROM quotes WHERE year(price_date) = year),
        (SELECT arg_max(adj_close, price_date) FROM quotes)
    ) AS new_price
    FROM (SELECT DISTINCT year, month, day FROM condense_transactions WHERE year >= 2010 AND month >= 8)
)
SELECT
    tx_id, year, month, day, price AS old_price, new_price, usd AS old_usd,
    (pairwise_net_sat // 100000000)::DOUBLE * new_price AS new_usd
FROM condense_transactions JOIN days USING (year, month, day) JOIN netted_transactions USING (tx_id)
WHERE new_price <> price
