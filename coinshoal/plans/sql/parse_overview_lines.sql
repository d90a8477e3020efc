-- uses: checked_lines
SELECT line_id, f[1]::BIGINT AS tx_id, f[2]::BIGINT AS block_id, f[3]::INT AS n_inputs, f[4]::INT AS n_outputs
FROM checked_lines
WHERE dump_name = 'tx_overview' AND reason IS NULL
