SELECT *, year(tx_date)::INT AS year, month(tx_date)::INT AS month, day(tx_date)::INT AS day
FROM (SELECT block_id, block_ts, make_timestamp(block_ts * 1000000)::DATE AS tx_date FROM blocks)
