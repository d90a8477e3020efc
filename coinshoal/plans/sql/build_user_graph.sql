-- uses: user_payments
SELECT src_user, dst_user, count(*) AS n_tx FROM user_payments GROUP BY ALL
