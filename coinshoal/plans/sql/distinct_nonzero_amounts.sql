-- uses: condense_transactions
SELECT DISTINCT year, usd FROM condense_transactions WHERE usd <> 0
