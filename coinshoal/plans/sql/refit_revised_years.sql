-- uses: classify_transactions, merged_blocks, merged_overview, merged_inputs, merged_outputs, parse_price_lines
WITH merged_prices AS (
    SELECT price_date, adj_close FROM parse_price_lines
    UNION SELECT price_date, adj_close FROM price_book ANTI JOIN parse_price_lines USING (price_date)
),
afterwards AS MATERIALIZED (
    WITH blocks AS (FROM merged_blocks), tx_overview AS (FROM merged_overview), price_book AS (FROM merged_prices),
        tx_inputs AS (FROM merged_inputs), tx_outputs AS (FROM merged_outputs)
    SELECT * FROM (${classify_transactions})
),
in_one_version AS (
    SELECT * EXCLUDE (cluster_id, centroid, class_name) FROM (FROM afterwards UNION ALL FROM classify_transactions)
    GROUP BY ALL HAVING count(*) = 1
)
SELECT afterwards.*, earlier.cluster_id AS old_cluster_id, afterwards.year IN (SELECT year FROM in_one_version) AS refitted
FROM afterwards LEFT JOIN classify_transactions earlier ON earlier.tx_id = afterwards.tx_id
