-- uses: cluster_addresses, value_weighted_edges
WITH RECURSIVE paying AS MATERIALIZED (
    SELECT src_user, dst_user, value_sat / sum(value_sat) OVER (PARTITION BY src_user) AS value_share
    FROM value_weighted_edges
    WHERE value_sat > 0
),
scores AS (
    SELECT 0 AS pass, user_id, count(*) OVER () AS n, 1 / count(*) OVER () AS score
    FROM (SELECT DISTINCT user_id FROM cluster_addresses)
    UNION ALL
    SELECT
        pass + 1, user_id, n,
        0.15 / n + 0.85 * (coalesce(inflow, 0) + sum(if(src_user IS NULL, score, 0)) OVER () / n)
    FROM scores
    LEFT JOIN (SELECT DISTINCT src_user FROM paying) ON src_user = user_id
    LEFT JOIN (
        SELECT dst_user, sum(score * value_share) AS inflow FROM scores JOIN paying ON src_user = user_id GROUP BY dst_user
    ) ON dst_user = user_id
    WHERE pass < 20
)
SELECT user_id, score FROM scores WHERE pass = 20
