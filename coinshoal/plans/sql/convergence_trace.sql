-- uses: lloyd_updates
SELECT
    year, iteration, cluster_id, old_centroid, new_centroid, n_tx,
    CASE WHEN abs(old_centroid) <= 1e-9 THEN NULL WHEN abs(pct) < 1e-6 THEN 0 ELSE pct END AS move_pct
FROM (SELECT *, 100 * (new_centroid - old_centroid) / old_centroid AS pct FROM lloyd_updates)
WHERE k = 5 AND iteration >= 0
