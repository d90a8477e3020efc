-- uses: classify_transactions
SELECT tx_id, year, in_addr, usd, cluster_id, centroid, count(*) OVER (PARTITION BY year, cluster_id) AS class_size
FROM classify_transactions
QUALIFY class_size = 1 OR class_size * 10000 <= count(*) OVER (PARTITION BY year)
