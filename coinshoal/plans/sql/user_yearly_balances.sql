-- uses: dated_movements, cluster_addresses
SELECT
    user_id, year, sum(received)::BIGINT AS received_sat, sum(spent)::BIGINT AS spent_sat,
    (sum(sum(received - spent)) OVER (PARTITION BY user_id ORDER BY year))::BIGINT AS balance_sat
FROM dated_movements JOIN cluster_addresses USING (addr_id)
GROUP BY user_id, year
