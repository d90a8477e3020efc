-- uses: netted_transactions, dated_transactions, daily_price_lookup
SELECT
    tx_id, block_id, year, month, day, in_addr, out_addrs,
    (pairwise_net_sat // 100000000)::DOUBLE * price AS usd,
    price
FROM netted_transactions JOIN dated_transactions USING (tx_id) JOIN daily_price_lookup USING (tx_date)
