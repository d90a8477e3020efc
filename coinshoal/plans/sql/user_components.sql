-- uses: cluster_addresses, user_neighbours
WITH RECURSIVE links AS (SELECT * FROM user_neighbours),
lowest(id, label) USING KEY (id) AS (
    SELECT DISTINCT user_id, user_id FROM cluster_addresses
    UNION ALL
    SELECT dst, min(changed.label)
    FROM lowest changed JOIN links ON src = changed.id JOIN recurring.lowest known ON known.id = dst
    WHERE changed.label < known.label
    GROUP BY dst
)
SELECT id AS user_id, label AS component_id, count(*) OVER (PARTITION BY label) AS component_size FROM lowest
