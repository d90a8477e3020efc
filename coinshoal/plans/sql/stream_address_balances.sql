-- uses: legs
SELECT
    addr_id,
    sum(if(side = 'out', value_sat, 0))::BIGINT AS received_sat,
    sum(if(side = 'in', value_sat, 0))::BIGINT AS spent_sat,
    sum(if(side = 'out', value_sat, -value_sat))::BIGINT AS balance_sat,
    count(*) AS n_legs
FROM legs
WHERE addr_id IS NOT NULL
GROUP BY addr_id
