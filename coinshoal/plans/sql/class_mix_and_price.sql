-- uses: class_profile, condense_corrected
WITH prices AS (SELECT year, arg_max(price, make_date(year, month, day)) AS year_price FROM condense_corrected GROUP BY year),
mix AS (SELECT year, class_name, tx_pct, usd_pct, year_price FROM class_profile JOIN prices USING (year)),
series AS (
    SELECT class_name, kind,
        CASE WHEN count(*) >= 3 AND count(DISTINCT round(share, 6)) > 1 AND count(DISTINCT round(ln(year_price), 6)) > 1
            THEN corr(share, ln(year_price))
        END AS correlation
    FROM (UNPIVOT mix ON tx_pct, usd_pct INTO NAME kind VALUE share)
    WHERE year_price > 0
    GROUP BY class_name, kind
)
SELECT
    b.*,
    100 * b.year_price / nullif((SELECT year_price FROM prices WHERE year = b.year - 1), 0) AS price_ratio_pct,
    b.tx_pct - a.tx_pct AS tx_point_diff,
    b.usd_pct - a.usd_pct AS usd_point_diff,
    (SELECT correlation FROM series WHERE class_name = b.class_name AND kind = 'tx_pct') AS tx_price_corr,
    (SELECT correlation FROM series WHERE class_name = b.class_name AND kind = 'usd_pct') AS usd_price_corr
FROM mix b LEFT JOIN mix a ON a.class_name = b.class_name AND a.year = b.year - 1
