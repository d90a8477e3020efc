-- uses: class_profile
SELECT
    class_name,
    CASE WHEN round(a.centroid, 6) <> 0 THEN 100 * (b.centroid - a.centroid) / a.centroid END AS centroid_pct_change,
    100 * b.n_tx / a.n_tx AS n_tx_ratio_pct,
    b.tx_pct - a.tx_pct AS tx_point_diff,
    CASE WHEN round(a.total_usd, 6) <> 0 THEN 100 * b.total_usd / a.total_usd END AS total_usd_ratio_pct,
    b.usd_pct - a.usd_pct AS usd_point_diff
FROM class_profile a JOIN class_profile b USING (class_name)
WHERE a.year = 2011 AND b.year = 2017
