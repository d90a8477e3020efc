-- uses: prior_year_classes
SELECT year, prior_class, class_name AS own_class, count(*) AS n_tx, round(sum(usd), 6) AS total_usd
FROM prior_year_classes
GROUP BY ALL
