-- uses: legs, parse_input_lines, parse_output_lines, merge_users_delivery, build_user_graph
WITH owned AS (
    SELECT DISTINCT tx_id, side, user_id
    FROM (
        SELECT tx_id, side, addr_id FROM legs
        UNION SELECT tx_id, 'in', addr_id FROM parse_input_lines
        UNION SELECT tx_id, 'out', addr_id FROM parse_output_lines
    ) JOIN merge_users_delivery USING (addr_id)
),
afterwards AS (
    SELECT sender.user_id AS src_user, receiver.user_id AS dst_user, count(*) AS n_tx
    FROM owned sender JOIN owned receiver USING (tx_id)
    WHERE sender.side = 'in' AND receiver.side = 'out' AND sender.user_id <> receiver.user_id
    GROUP BY ALL
)
SELECT src_user, dst_user, afterwards.n_tx, earlier.n_tx AS old_n_tx
FROM afterwards LEFT JOIN build_user_graph earlier USING (src_user, dst_user)
