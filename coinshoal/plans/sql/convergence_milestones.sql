-- uses: convergence_trace
SELECT year, iteration, count(move_pct)::INT AS n_centroids, avg(move_pct) AS mean_move_pct
FROM convergence_trace
WHERE iteration IN (5, 10, 15, 20, 25, 30)
GROUP BY ALL
