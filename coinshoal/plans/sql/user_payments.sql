-- uses: legs, cluster_addresses
WITH owned AS (SELECT * FROM legs JOIN cluster_addresses USING (addr_id))
SELECT tx_id, src_user, user_id AS dst_user, sum(value_sat)::BIGINT AS value_sat
FROM owned JOIN (SELECT DISTINCT tx_id, user_id AS src_user FROM owned WHERE side = 'in') USING (tx_id)
WHERE side = 'out' AND user_id <> src_user
GROUP BY ALL
