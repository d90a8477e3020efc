-- uses: cluster_addresses, user_neighbours, label_users
WITH RECURSIVE reached(id, hops, known_user) USING KEY (id) AS (
    SELECT user_id, 0, user_id FROM label_users WHERE is_main
    UNION ALL
    SELECT dst, min(hops) + 1, min(known_user)
    FROM reached JOIN user_neighbours ON src = id
    WHERE dst NOT IN (SELECT id FROM recurring.reached)
    GROUP BY dst
)
SELECT everyone.user_id, hops, known_user, addr_label
FROM (SELECT DISTINCT user_id FROM cluster_addresses) everyone
LEFT JOIN reached ON id = everyone.user_id
LEFT JOIN label_users ON label_users.user_id = known_user AND is_main
