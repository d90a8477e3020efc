-- uses: legs, cluster_addresses, dated_transactions, daily_price_lookup
WITH entries AS (
    SELECT
        user_id, tx_id,
        coalesce(sum(value_sat) FILTER (side = 'in'), 0)::BIGINT AS spent_sat,
        coalesce(sum(value_sat) FILTER (side = 'out'), 0)::BIGINT AS received_sat,
        bool_or(side = 'in') AS sends
    FROM legs JOIN cluster_addresses USING (addr_id)
    GROUP BY user_id, tx_id
)
SELECT
    user_id, tx_id, tx_date, spent_sat, received_sat,
    sum(received_sat - spent_sat) OVER (PARTITION BY user_id ORDER BY tx_id)::BIGINT AS balance_sat,
    (
        SELECT other.user_id FROM entries other WHERE other.tx_id = own.tx_id AND other.sends <> own.sends
        ORDER BY other.received_sat DESC, other.user_id LIMIT 1
    ) AS partner_user,
    (received_sat - spent_sat) / 100000000 * asof_price AS net_usd
FROM entries own LEFT JOIN dated_transactions USING (tx_id) LEFT JOIN daily_price_lookup USING (tx_date)
