WITH declared_inputs AS (
    SELECT i.* FROM (SELECT DISTINCT * FROM tx_inputs) i JOIN tx_overview USING (tx_id)
    WHERE seq >= 0 AND seq < n_inputs
    QUALIFY count(*) OVER (PARTITION BY tx_id) = n_inputs
),
declared_outputs AS (
    SELECT o.* FROM (SELECT DISTINCT * FROM tx_outputs) o JOIN tx_overview USING (tx_id)
    WHERE seq >= 0 AND seq < n_outputs
    QUALIFY count(*) OVER (PARTITION BY tx_id) = n_outputs
)
SELECT * FROM (
    WITH tx_inputs AS (SELECT * FROM declared_inputs), tx_outputs AS (SELECT * FROM declared_outputs)
    SELECT * FROM (${condense_transactions})
)
