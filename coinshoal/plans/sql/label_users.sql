-- uses: cluster_addresses, address_labels
SELECT
    user_id, addr_label, count(DISTINCT addr_id) AS n_addrs,
    row_number() OVER (PARTITION BY user_id ORDER BY count(DISTINCT addr_id) DESC, addr_label) = 1 AS is_main
FROM cluster_addresses JOIN address_labels USING (addr_id)
GROUP BY user_id, addr_label
