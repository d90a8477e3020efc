-- uses: block_calendar, daily_price_lookup
SELECT DISTINCT
    made.tx_id, made.seq, made.addr_id, made.value_sat,
    n_inputs = 0 AS minted,
    tx_date,
    ((SELECT max(tx_date) FROM block_calendar) - tx_date)::INT AS idle_days,
    made.value_sat / 100000000 * asof_price AS usd_then,
    made.value_sat / 100000000 * (SELECT arg_max(asof_price, tx_date) FROM daily_price_lookup) AS usd_now
FROM tx_outputs made
    LEFT JOIN tx_overview USING (tx_id) LEFT JOIN block_calendar USING (block_id) LEFT JOIN daily_price_lookup USING (tx_date)
WHERE NOT EXISTS (FROM tx_inputs WHERE prev_tx_id = made.tx_id AND prev_output_seq = made.seq)
