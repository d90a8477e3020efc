-- uses: build_user_graph, label_users
SELECT src_user AS user_id, addr_label, 'paid' AS direction, count(*) AS n_partners, sum(n_tx)::BIGINT AS n_tx
FROM build_user_graph JOIN label_users ON label_users.user_id = dst_user
GROUP BY src_user, addr_label
UNION ALL
SELECT dst_user, addr_label, 'received', count(*), sum(n_tx)::BIGINT
FROM build_user_graph JOIN label_users ON label_users.user_id = src_user
GROUP BY dst_user, addr_label
