-- uses: legs
WITH findings AS (
    SELECT 'block_tx_count' AS issue, block_id AS subject_id, n_txs::BIGINT AS n_declared, count(tx_id) AS n_found
    FROM blocks LEFT JOIN tx_overview USING (block_id) GROUP BY ALL
    UNION ALL
    SELECT 'unknown_block', block_id, NULL, count(*)
    FROM tx_overview ANTI JOIN blocks USING (block_id) GROUP BY ALL
    UNION ALL
    SELECT 'input_count', tx_id, n_inputs, count(*) FILTER (side = 'in')
    FROM tx_overview LEFT JOIN legs USING (tx_id) GROUP BY ALL
    UNION ALL
    SELECT 'output_count', tx_id, n_outputs, count(*) FILTER (side = 'out')
    FROM tx_overview LEFT JOIN legs USING (tx_id) GROUP BY ALL
    UNION ALL
    SELECT 'unknown_transaction', tx_id, NULL, count(*)
    FROM legs ANTI JOIN tx_overview USING (tx_id) GROUP BY ALL
)
SELECT * FROM findings WHERE n_declared IS DISTINCT FROM n_found
