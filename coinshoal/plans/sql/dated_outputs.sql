-- uses: dated_transactions
SELECT DISTINCT tx_id, seq, block_id, year, month, day, n_inputs, n_outputs, addr_id, value_sat
FROM tx_outputs JOIN dated_transactions USING (tx_id)
