-- uses: user_payments
SELECT
    src_user, dst_user, count(*) AS n_tx, sum(value_sat)::BIGINT AS value_sat, max(value_sat) AS max_tx_sat,
    sum(value_sat) / nullif(sum(sum(value_sat)) OVER (PARTITION BY src_user), 0) AS value_share
FROM user_payments
GROUP BY src_user, dst_user
