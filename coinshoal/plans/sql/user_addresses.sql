-- uses: cluster_addresses, user_neighbours
WITH chosen AS (
    SELECT src AS user_id, count(*) AS n_partners FROM user_neighbours GROUP BY src ORDER BY n_partners DESC, src LIMIT 100
)
SELECT user_id, n_partners, n_addrs, list(addr_id ORDER BY addr_id) AS addr_ids
FROM chosen JOIN cluster_addresses USING (user_id)
GROUP BY ALL
