-- uses: legs, match_change, non_change_legs, paid_value_and_fee
WITH senders AS (
    SELECT tx_id, addr_id AS in_addr
    FROM legs
    WHERE side = 'in'
    QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY value_sat DESC, seq) = 1
),
recipients AS (
    SELECT tx_id, string_agg(addr_id::VARCHAR, ',' ORDER BY seq) AS out_addrs
    FROM non_change_legs
    WHERE side = 'out'
    GROUP BY tx_id
),
pairwise AS (
    SELECT tx_id, sum(diff_sat) AS pairwise_net_sat
    FROM (
        SELECT tx_id, diff_sat FROM match_change
        UNION ALL
        SELECT tx_id, value_sat FROM non_change_legs WHERE side = 'in'
    )
    GROUP BY tx_id
)
SELECT tx_id, in_addr, coalesce(out_addrs, '') AS out_addrs, input_sat - change_sat AS net_sat, pairwise_net_sat
FROM paid_value_and_fee JOIN senders USING (tx_id) JOIN pairwise USING (tx_id) LEFT JOIN recipients USING (tx_id)
