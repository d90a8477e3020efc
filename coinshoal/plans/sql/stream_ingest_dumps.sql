-- uses: checked_lines
SELECT dump_name, received_at::DATE AS received_on, count(*) - count(reason) AS n_valid, count(reason) AS n_rejected
FROM checked_lines
GROUP BY ALL
