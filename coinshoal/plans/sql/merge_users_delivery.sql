-- uses: legs, cluster_addresses, parse_input_lines, parse_output_lines
WITH RECURSIVE all_legs AS (
    SELECT tx_id, side, addr_id FROM legs
    UNION SELECT tx_id, 'in', addr_id FROM parse_input_lines
    UNION SELECT tx_id, 'out', addr_id FROM parse_output_lines
),
spends AS (
    SELECT addr_id AS a, max(addr_id) OVER (PARTITION BY tx_id) AS b FROM all_legs WHERE side = 'in' AND addr_id IS NOT NULL
),
links AS MATERIALIZED (SELECT a AS src, b AS dst FROM spends UNION SELECT b, a FROM spends),
lowest(id, label) USING KEY (id) AS (
    SELECT DISTINCT addr_id, addr_id FROM all_legs WHERE addr_id IS NOT NULL
    UNION ALL
    SELECT dst, min(changed.label)
    FROM lowest changed JOIN links ON src = changed.id JOIN recurring.lowest known ON known.id = dst
    WHERE changed.label < known.label
    GROUP BY dst
)
SELECT id AS addr_id, label AS user_id, earlier.user_id AS old_user_id
FROM lowest LEFT JOIN cluster_addresses earlier ON earlier.addr_id = id
