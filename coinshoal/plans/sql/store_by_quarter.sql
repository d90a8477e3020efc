-- uses: condense_transactions
SELECT
    year,
    ((month + 2) // 3)::INT AS quarter,
    count(*) AS n_tx,
    count(DISTINCT in_addr) AS n_senders,
    sum(usd) AS total_usd,
    min(make_date(year, month, day)) AS first_day,
    max(make_date(year, month, day)) AS last_day
FROM condense_transactions
GROUP BY ALL
