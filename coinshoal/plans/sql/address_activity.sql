-- uses: legs, cluster_addresses
SELECT
    addr_id, user_id, n_tx,
    row_number() OVER (PARTITION BY user_id ORDER BY n_tx DESC, addr_id) AS addr_rank,
    CASE WHEN n_tx > 16000 THEN 'spam_like' WHEN n_tx < 5 THEN 'rare' ELSE 'usual' END AS activity
FROM cluster_addresses JOIN (SELECT addr_id, count(DISTINCT tx_id) AS n_tx FROM legs GROUP BY addr_id) USING (addr_id)
