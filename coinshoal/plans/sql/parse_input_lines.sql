-- uses: checked_lines
SELECT
    line_id, f[1]::BIGINT AS tx_id, f[2]::INT AS seq, f[3]::BIGINT AS prev_tx_id, f[4]::INT AS prev_output_seq,
    nullif(f[5], '')::BIGINT AS addr_id, f[6]::BIGINT AS value_sat
FROM checked_lines
WHERE dump_name = 'tx_inputs' AND reason IS NULL
