-- uses: condense_transactions
-- Every update of the fits with two to eight classes. Iteration -1 holds the start values.
WITH RECURSIVE amounts AS MATERIALIZED (SELECT year, usd, count(*) AS n FROM condense_transactions GROUP BY ALL),
candidates AS (
    SELECT year, usd, row_number() OVER (PARTITION BY year ORDER BY usd) AS place, count(*) OVER (PARTITION BY year) AS n
    FROM amounts
    WHERE usd <> 0
),
wanted AS (
    SELECT year, k, unnest(range(1, 2 * k, 2)) AS odd
    FROM (SELECT year, unnest(range(2, 9)) AS k FROM (SELECT DISTINCT year FROM amounts))
),
starts AS (
    SELECT DISTINCT w.year, k, coalesce(usd, 0) AS usd
    FROM wanted w LEFT JOIN candidates c ON c.year = w.year AND place = ceil(n * odd / (2 * k))
),
updates AS (
    SELECT
        year, k::INT AS k, -1 AS iteration,
        (row_number() OVER (PARTITION BY year, k ORDER BY usd) - 1)::INT AS cluster_id,
        NULL::DOUBLE AS old_centroid, usd AS new_centroid, 0::BIGINT AS n_tx
    FROM starts
    UNION ALL
    (
        WITH running AS (
            SELECT * FROM updates
            QUALIFY iteration < 33
                AND (iteration = -1 OR max(pow(new_centroid - old_centroid, 2)) OVER (PARTITION BY year, k) > 3)
        ),
        members AS (
            SELECT year, k, usd, n, arg_min(cluster_id, (abs(usd - new_centroid), cluster_id)) AS cluster_id
            FROM amounts JOIN running USING (year)
            GROUP BY ALL
        )
        SELECT
            year, k, iteration + 1, cluster_id, new_centroid,
            -- The values are added without rounding, in units of 2^-62.
            coalesce(sum((usd * 2 ** 62)::HUGEINT * n)::DOUBLE / 2 ** 62 / sum(n), new_centroid), coalesce(sum(n), 0)
        FROM running LEFT JOIN members USING (year, k, cluster_id)
        GROUP BY year, k, iteration, cluster_id, new_centroid
    )
)
SELECT * FROM updates
