-- uses: classify_transactions, cluster_addresses
WITH classes AS (
    SELECT user_id, year, arg_max(class_name, cluster_id) AS class_name
    FROM classify_transactions JOIN cluster_addresses ON addr_id = in_addr
    GROUP BY ALL
),
steps AS (
    SELECT
        coalesce(later.year, earlier.year + 1) AS year,
        coalesce(earlier.class_name, 'none') AS from_class,
        coalesce(later.class_name, 'none') AS to_class
    FROM classes earlier FULL JOIN classes later ON later.user_id = earlier.user_id AND later.year = earlier.year + 1
)
SELECT *, count(*) AS n_users FROM steps WHERE year IN (SELECT year FROM classify_transactions) GROUP BY ALL
