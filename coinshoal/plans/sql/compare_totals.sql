-- uses: condense_transactions
WITH years AS (
    SELECT year, [count(*)::DOUBLE, sum(usd), arg_max(price, (month, day))] AS measures
    FROM condense_transactions
    GROUP BY year
),
sides AS (
    SELECT
        measure_name,
        (SELECT measures[place] FROM years WHERE year = 2011) AS value_a,
        (SELECT measures[place] FROM years WHERE year = 2017) AS value_b
    FROM (VALUES (1, 'transactions'), (2, 'total_usd'), (3, 'price')) AS listed(place, measure_name)
)
SELECT *, CASE WHEN round(value_a, 6) <> 0 THEN 100 * value_b / value_a END AS ratio_pct FROM sides
