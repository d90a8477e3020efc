-- uses: condense_transactions, fit_spending_classes
SELECT condense_transactions.*, cluster_id, centroid, class_name
FROM condense_transactions JOIN fit_spending_classes USING (year)
QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY abs(usd - centroid), cluster_id) = 1
