-- uses: checked_lines
SELECT line_id, f[1]::BIGINT AS tx_id, f[2]::INT AS seq, nullif(f[3], '')::BIGINT AS addr_id, f[4]::BIGINT AS value_sat
FROM checked_lines
WHERE dump_name = 'tx_outputs' AND reason IS NULL
