-- uses: parse_input_lines
SELECT * EXCLUDE (line_id) FROM (FROM tx_inputs UNION ALL BY NAME FROM parse_input_lines)
QUALIFY row_number() OVER (PARTITION BY tx_id, seq ORDER BY line_id DESC NULLS LAST) = 1
