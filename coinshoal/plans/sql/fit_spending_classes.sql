-- uses: lloyd_updates
SELECT
    year,
    cluster_id,
    ['Minnow', 'Salmon', 'Tuna', 'Shark', 'Big Fish'][cluster_id + 1] AS class_name,
    arg_min(new_centroid, iteration) AS start_value,
    arg_max(new_centroid, iteration) AS centroid,
    max(iteration) + 1 AS n_updates,
    max(arg_max(pow(new_centroid - old_centroid, 2), iteration)) OVER (PARTITION BY year) <= 3 AS converged
FROM lloyd_updates
WHERE k = 5
GROUP BY year, cluster_id
