-- uses: user_payments, dated_transactions, label_users
SELECT
    year, coalesce(sender.addr_label, '') AS src_label, coalesce(receiver.addr_label, '') AS dst_label,
    count(DISTINCT tx_id) AS n_tx, sum(value_sat)::BIGINT AS value_sat
FROM user_payments
JOIN dated_transactions USING (tx_id)
LEFT JOIN label_users sender ON sender.user_id = src_user AND sender.is_main
LEFT JOIN label_users receiver ON receiver.user_id = dst_user AND receiver.is_main
GROUP BY ALL
