-- uses: netted_transactions
SELECT * REPLACE (pairwise_net_sat::DECIMAL(38, 0) AS pairwise_net_sat) FROM netted_transactions
