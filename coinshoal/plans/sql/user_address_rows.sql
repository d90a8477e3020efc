-- uses: user_addresses
SELECT user_id, unnest(addr_ids) AS addr_id, n_partners FROM user_addresses
