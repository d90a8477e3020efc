-- uses: legs
SELECT *
FROM legs leg
WHERE NOT EXISTS (
    SELECT 1 FROM legs other WHERE other.tx_id = leg.tx_id AND other.addr_id = leg.addr_id AND other.side <> leg.side
)
