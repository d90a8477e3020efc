-- uses: convergence_trace, fit_spending_classes, classify_transactions
WITH early AS (
    SELECT year, cluster_id, arg_max(new_centroid, iteration) AS centroid, count(*) AS n_updates
    FROM convergence_trace
    WHERE iteration < 26
    GROUP BY ALL
),
gaps AS (
    SELECT year, max(f.n_updates - e.n_updates)::INT AS updates_saved, round(max(abs(f.centroid - e.centroid)), 2) AS gap
    FROM fit_spending_classes f JOIN early e USING (year, cluster_id)
    GROUP BY year
),
members AS (
    SELECT year, tx_id, t.cluster_id, arg_min(e.cluster_id, (abs(usd - e.centroid), e.cluster_id)) AS early_id
    FROM classify_transactions t JOIN early e USING (year)
    GROUP BY ALL
)
SELECT
    year, count(*) AS n_tx, updates_saved,
    count(*) FILTER (cluster_id <> early_id) AS n_reclassified,
    gap AS max_centroid_gap
FROM members JOIN gaps USING (year)
GROUP BY ALL
