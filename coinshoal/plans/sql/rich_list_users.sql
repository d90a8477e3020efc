-- uses: rich_list, cluster_addresses, label_users
SELECT
    year, user_id, n_addrs,
    count(*) AS n_listed, min(addr_rank) AS best_rank, sum(balance_sat)::BIGINT AS listed_sat, addr_label
FROM rich_list
JOIN cluster_addresses USING (addr_id)
LEFT JOIN (SELECT user_id, addr_label FROM label_users WHERE is_main) USING (user_id)
GROUP BY ALL
