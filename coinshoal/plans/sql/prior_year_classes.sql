-- uses: classify_transactions, fit_spending_classes
SELECT t.*, model.class_name AS prior_class, model.centroid AS prior_centroid
FROM classify_transactions t JOIN fit_spending_classes model ON model.year = t.year - 1
QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY abs(usd - model.centroid), model.cluster_id) = 1
