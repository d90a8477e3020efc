-- uses: block_calendar
WITH quotes AS (SELECT DISTINCT price_date, adj_close FROM price_book WHERE adj_close IS NOT NULL),
days AS (
    SELECT tx_date, count(tx_id) AS n_tx FROM block_calendar LEFT JOIN tx_overview USING (block_id) GROUP BY tx_date
),
candidates AS (
    SELECT
        *,
        year(tx_date) >= 2010 AND month(tx_date) >= 8 AS in_gate,
        (SELECT adj_close FROM quotes WHERE price_date = tx_date) AS of_day,
        (SELECT arg_min(adj_close, price_date) FROM quotes WHERE year(price_date) = year(tx_date)) AS year_first,
        (SELECT arg_max(adj_close, price_date) FROM quotes) AS book_last,
        (SELECT arg_max(adj_close, price_date) FROM quotes WHERE price_date <= tx_date) AS latest
    FROM days
)
SELECT
    tx_date,
    n_tx,
    coalesce(CASE WHEN in_gate THEN coalesce(of_day, year_first, book_last) END, 0.04951) AS price,
    CASE
        WHEN NOT in_gate OR book_last IS NULL THEN 'constant'
        WHEN of_day IS NOT NULL THEN 'day'
        WHEN year_first IS NOT NULL THEN 'year_first'
        ELSE 'book_last'
    END AS price_rule,
    coalesce(latest, 0.04951) AS asof_price
FROM candidates
