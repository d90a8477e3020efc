WITH flagged AS (
    SELECT
        i.tx_id, i.seq, prev_tx_id, prev_output_seq,
        o.tx_id IS NULL AS missing_output,
        o.tx_id IS NOT NULL AND (o.value_sat <> i.value_sat OR o.addr_id IS DISTINCT FROM i.addr_id) AS mismatch,
        count(*) OVER (PARTITION BY prev_tx_id, prev_output_seq) > 1 AS double_spend
    FROM (SELECT DISTINCT * FROM tx_inputs) i
    LEFT JOIN (SELECT DISTINCT * FROM tx_outputs) o ON o.tx_id = prev_tx_id AND o.seq = prev_output_seq
)
SELECT * FROM flagged WHERE missing_output OR mismatch OR double_spend
