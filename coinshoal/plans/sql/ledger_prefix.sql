-- uses: legs
SELECT *
FROM legs
WHERE tx_id IN (
    SELECT tx_id
    FROM tx_overview
    QUALIFY row_number() OVER (ORDER BY tx_id) <= least(ceil(count(*) OVER () / 3), 100000000)
)
