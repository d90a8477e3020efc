SELECT tx_id, 'in' AS side, seq, addr_id, value_sat FROM tx_inputs
UNION
SELECT tx_id, 'out' AS side, seq, addr_id, value_sat FROM tx_outputs
