-- uses: condense_transactions, merged_blocks, merged_overview, merged_inputs, merged_outputs
WITH afterwards AS (
    WITH blocks AS (FROM merged_blocks), tx_overview AS (FROM merged_overview),
        tx_inputs AS (FROM merged_inputs), tx_outputs AS (FROM merged_outputs)
    SELECT * FROM (${condense_transactions})
)
SELECT
    afterwards.*,
    CASE
        WHEN earlier.tx_id IS NULL THEN 'inserted'
        WHEN earlier IS DISTINCT FROM afterwards THEN 'updated'
        ELSE 'unchanged'
    END AS merge_status
FROM afterwards LEFT JOIN condense_transactions earlier ON earlier.tx_id = afterwards.tx_id
