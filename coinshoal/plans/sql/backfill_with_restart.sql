-- uses: dated_inputs, dated_outputs, classify_transactions
SELECT
    year,
    (SELECT count(*) FROM dated_inputs i WHERE i.year = years.year) AS n_input_rows,
    (SELECT count(*) FROM dated_outputs o WHERE o.year = years.year) AS n_output_rows,
    count(tx_id) AS n_tx,
    coalesce(sum(usd), 0) AS total_usd,
    count(DISTINCT cluster_id)::INT AS n_classes
FROM (SELECT year FROM dated_inputs UNION SELECT year FROM dated_outputs) years
LEFT JOIN classify_transactions USING (year)
GROUP BY years.year
