-- uses: classify_transactions
SELECT
    year, cluster_id, class_name, centroid,
    count(*) AS n_tx,
    100 * count(*) / sum(count(*)) OVER whole_year AS tx_pct,
    sum(usd) AS total_usd,
    CASE WHEN round(sum(sum(usd)) OVER whole_year, 6) <> 0 THEN 100 * sum(usd) / sum(sum(usd)) OVER whole_year END AS usd_pct
FROM classify_transactions
GROUP BY year, cluster_id, class_name, centroid
WINDOW whole_year AS (PARTITION BY year)
