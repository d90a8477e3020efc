-- uses: legs, dated_transactions
SELECT
    tx_id, block_id, year, month, day,
    list({'seq': seq, 'addr_id': addr_id, 'value_sat': value_sat} ORDER BY seq) FILTER (side = 'in') AS inputs,
    list({'seq': seq, 'addr_id': addr_id, 'value_sat': value_sat} ORDER BY seq) FILTER (side = 'out') AS outputs
FROM legs JOIN dated_transactions USING (tx_id)
GROUP BY ALL
HAVING count(DISTINCT side) = 2
