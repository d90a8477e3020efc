-- uses: parse_overview_lines
SELECT * EXCLUDE (line_id) FROM (FROM tx_overview UNION ALL BY NAME FROM parse_overview_lines)
QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY line_id DESC NULLS LAST) = 1
