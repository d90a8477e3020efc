-- uses: condense_corrected
WITH months AS (
    SELECT
        year, month, count(*) AS n_tx, list(usd ORDER BY usd)[(count(*) + 1) // 2] AS median_usd,
        [
            count(*) FILTER (usd < 1),
            count(*) FILTER (usd >= 1 AND usd < 10),
            count(*) FILTER (usd >= 10 AND usd < 100),
            count(*) FILTER (usd >= 100 AND usd < 1000),
            count(*) FILTER (usd >= 1000 AND usd < 10000),
            count(*) FILTER (usd >= 10000 AND usd < 100000),
            count(*) FILTER (usd >= 100000)
        ] AS band_counts
    FROM condense_corrected
    GROUP BY year, month
)
SELECT
    this.*,
    list_sum([abs(this.band_counts[i] / this.n_tx - prior.band_counts[i] / prior.n_tx) FOR i IN range(1, 8)]) / 2 AS shift
FROM months this LEFT JOIN months prior ON prior.year * 12 + prior.month + 1 = this.year * 12 + this.month
