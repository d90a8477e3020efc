WITH split AS (SELECT line_no, string_split(regexp_replace(raw_line, '\r\z', ''), ',') AS f FROM price_lines),
typed AS (
    SELECT
        line_no,
        CASE WHEN regexp_full_match(f[1], '\d{4}-\d{2}-\d{2}') THEN try_cast(f[1] AS DATE) END AS price_date,
        [CASE WHEN regexp_full_match(field, '\d+(\.\d+)?') THEN try_cast(field AS DOUBLE) END FOR field IN f] AS p,
        CASE WHEN regexp_full_match(f[7], '\d{1,18}') THEN try_cast(f[7] AS BIGINT) END AS volume_usd
    FROM split
)
SELECT
    price_date, year(price_date)::INT AS year, month(price_date)::INT AS month, day(price_date)::INT AS day,
    p[2] AS open_usd, p[3] AS high_usd, p[4] AS low_usd, p[5] AS close_usd, p[6] AS adj_close, volume_usd
FROM typed
WHERE year(price_date) > 0 AND p[6] IS NOT NULL
QUALIFY line_no = max(line_no) OVER (PARTITION BY price_date)
