-- uses: condense_transactions, condense_corrected, netted_transactions
SELECT
    published.year,
    published.month,
    count(*) AS n_tx,
    count(*) FILTER (pairwise_net_sat <> corrected.net_sat) AS n_netting,
    count(*) FILTER (corrected.net_sat BETWEEN 1 AND 99999999) AS n_under_one_coin,
    count(*) FILTER (published.price <> corrected.price) AS n_repriced,
    sum(published.usd) AS published_usd,
    sum(corrected.usd) AS corrected_usd
FROM condense_transactions published
JOIN condense_corrected corrected USING (tx_id)
JOIN netted_transactions USING (tx_id)
GROUP BY ALL
