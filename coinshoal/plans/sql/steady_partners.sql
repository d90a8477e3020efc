-- uses: user_payments, dated_transactions
WITH RECURSIVE links AS MATERIALIZED (
    SELECT src, dst
    FROM (
        SELECT tx_id, src_user AS src, dst_user AS dst FROM user_payments
        UNION ALL
        SELECT tx_id, dst_user, src_user FROM user_payments
    ) JOIN dated_transactions USING (tx_id)
    GROUP BY ALL
    HAVING count(DISTINCT (year, month)) >= 3
),
lowest(id, label) USING KEY (id) AS (
    SELECT DISTINCT src, src FROM links
    UNION ALL
    SELECT dst, min(changed.label)
    FROM lowest changed JOIN links ON src = changed.id JOIN recurring.lowest known ON known.id = dst
    WHERE changed.label < known.label
    GROUP BY dst
)
SELECT
    id AS user_id,
    (SELECT count(*) FROM links WHERE src = id) AS n_partners,
    label AS group_id,
    count(*) OVER (PARTITION BY label) AS group_size
FROM lowest
