-- uses: dated_transactions, address_labels
SELECT DISTINCT tx_id, seq, addr_label, addr_id, value_sat, block_ts
FROM tx_outputs JOIN dated_transactions USING (tx_id) JOIN address_labels USING (addr_id)
WHERE reported_at IS NULL OR reported_at <= make_timestamp(block_ts * 1000000)
