-- uses: address_labels
WITH RECURSIVE reached AS (
    SELECT tx_id, seq, 0 AS hops, addr_id, value_sat
    FROM tx_outputs
    WHERE addr_id IN (SELECT addr_id FROM address_labels WHERE addr_label = 'theft')
    UNION
    SELECT o.tx_id, o.seq, hops + 1, o.addr_id, o.value_sat
    FROM reached
    JOIN tx_inputs i ON i.prev_tx_id = reached.tx_id AND i.prev_output_seq = reached.seq
    JOIN tx_outputs o ON o.tx_id = i.tx_id
    WHERE hops < 10
)
SELECT tx_id, seq, min(hops) AS hops, addr_id, value_sat FROM reached GROUP BY ALL
