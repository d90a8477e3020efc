-- uses: parse_block_lines
SELECT * EXCLUDE (line_id, year, month, day) FROM (FROM blocks UNION ALL BY NAME FROM parse_block_lines)
QUALIFY row_number() OVER (PARTITION BY block_id ORDER BY line_id DESC NULLS LAST) = 1
