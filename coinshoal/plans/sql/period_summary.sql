-- uses: fit_spending_classes, class_profile
SELECT
    year,
    sum(total_usd) AS total_usd,
    list(coalesce(total_usd, 0) ORDER BY cluster_id) AS class_usd,
    list(coalesce(n_tx, 0) ORDER BY cluster_id) AS class_counts
FROM fit_spending_classes LEFT JOIN class_profile USING (year, cluster_id)
GROUP BY year
