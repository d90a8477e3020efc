-- uses: lloyd_updates, condense_transactions
WITH finals AS (SELECT * FROM lloyd_updates QUALIFY iteration = max(iteration) OVER (PARTITION BY year, k)),
errors AS (
    SELECT year, k, iteration, tx_id, usd, count(*) AS n_centroids, min(pow(usd - new_centroid, 2)) AS error
    FROM condense_transactions JOIN finals USING (year)
    GROUP BY ALL
)
SELECT
    year, k, n_centroids::INT AS n_centroids, iteration + 1 AS n_updates,
    CASE WHEN min(usd) < max(usd) THEN round(avg(error) / var_pop(usd), 8) END AS unexplained
FROM errors
GROUP BY year, k, n_centroids, iteration
