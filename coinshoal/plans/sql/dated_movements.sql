-- uses: legs, dated_transactions
SELECT addr_id, year, if(side = 'out', value_sat, 0) AS received, if(side = 'in', value_sat, 0) AS spent
FROM legs JOIN dated_transactions USING (tx_id)
WHERE addr_id IS NOT NULL
