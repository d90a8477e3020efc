-- uses: prior_year_classes
SELECT tx_id, year, month, day, in_addr, usd, prior_centroid AS centroid
FROM prior_year_classes
WHERE prior_class = 'Big Fish'
