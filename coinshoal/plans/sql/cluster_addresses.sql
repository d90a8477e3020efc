-- uses: legs
WITH RECURSIVE spends AS (
    SELECT DISTINCT addr_id AS a, max(addr_id) OVER (PARTITION BY tx_id) AS b FROM tx_inputs WHERE addr_id IS NOT NULL
),
links AS MATERIALIZED (SELECT a AS src, b AS dst FROM spends UNION SELECT b, a FROM spends),
lowest(id, label) USING KEY (id) AS (
    SELECT DISTINCT addr_id, addr_id FROM legs WHERE addr_id IS NOT NULL
    UNION ALL
    SELECT dst, min(changed.label)
    FROM lowest changed JOIN links ON src = changed.id JOIN recurring.lowest known ON known.id = dst
    WHERE changed.label < known.label
    GROUP BY dst
)
SELECT id AS addr_id, label AS user_id, count(*) OVER (PARTITION BY label) AS n_addrs FROM lowest
