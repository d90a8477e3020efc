-- uses: condense_transactions
SELECT tx_id, block_id, in_addr, out_addrs, year, month, day, usd FROM condense_transactions WHERE year = 2010
