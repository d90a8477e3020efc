-- uses: condense_transactions
SELECT * FROM condense_transactions QUALIFY row_number() OVER (PARTITION BY year ORDER BY tx_id) <= 20
