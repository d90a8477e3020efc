-- uses: legs, non_change_legs
WITH totals AS (
    SELECT tx_id, sum(value_sat) FILTER (side = 'in') AS spent, sum(value_sat) FILTER (side = 'out') AS sent
    FROM legs
    GROUP BY tx_id
),
payments AS (SELECT tx_id, sum(value_sat) AS paid FROM non_change_legs WHERE side = 'out' GROUP BY tx_id)
SELECT
    tx_id,
    spent::BIGINT AS input_sat,
    (sent - coalesce(paid, 0))::BIGINT AS change_sat,
    coalesce(paid, 0)::BIGINT AS paid_sat,
    (spent - sent)::BIGINT AS fee_sat
FROM totals LEFT JOIN payments USING (tx_id)
WHERE spent IS NOT NULL AND sent IS NOT NULL
