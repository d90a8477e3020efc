-- uses: parse_output_lines
SELECT * EXCLUDE (line_id) FROM (FROM tx_outputs UNION ALL BY NAME FROM parse_output_lines)
QUALIFY row_number() OVER (PARTITION BY tx_id, seq ORDER BY line_id DESC NULLS LAST) = 1
