-- uses: checked_lines
SELECT
    line_id, f[1]::BIGINT AS block_id, f[2] AS block_hash, f[3]::BIGINT AS block_ts, f[4]::INT AS n_txs,
    year(make_timestamp(block_ts * 1000000))::INT AS year,
    month(make_timestamp(block_ts * 1000000))::INT AS month,
    day(make_timestamp(block_ts * 1000000))::INT AS day
FROM checked_lines
WHERE dump_name = 'blocks' AND reason IS NULL
