-- uses: dated_outputs
SELECT
    make_date(year, month, day) AS tx_date,
    count(*) AS n_outputs,
    sum(value_sat)::BIGINT AS total_sat,
    max(value_sat) AS max_sat,
    sum(if(n_inputs = 0, value_sat, 0))::BIGINT AS minted_sat
FROM dated_outputs
GROUP BY ALL
