-- uses: condense_transactions
SELECT * FROM condense_transactions WHERE year = 2011
