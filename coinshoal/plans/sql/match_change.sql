-- uses: legs
SELECT i.tx_id, i.seq AS in_seq, o.seq AS out_seq, i.addr_id, i.value_sat - o.value_sat AS diff_sat
FROM legs i JOIN legs o ON i.tx_id = o.tx_id AND i.addr_id = o.addr_id
WHERE i.side = 'in' AND o.side = 'out'
