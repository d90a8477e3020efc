WITH rules(dump_name, patterns) AS (
    VALUES
        ('blocks', ['\d{1,18}', '(?s).+', '\d{1,10}', '\d{1,9}']),
        ('tx_overview', ['\d{1,18}', '\d{1,18}', '\d{1,9}', '\d{1,9}']),
        ('tx_inputs', ['\d{1,18}', '\d{1,9}', '\d{1,18}', '\d{1,9}', '\d{0,18}', '\d{1,18}']),
        ('tx_outputs', ['\d{1,18}', '\d{1,9}', '\d{0,18}', '\d{1,18}'])
),
bare AS (SELECT *, regexp_replace(raw_line, '\r\z', '') AS line FROM dump_lines LEFT JOIN rules USING (dump_name)),
split AS (SELECT *, string_split(line, chr(9)) AS f FROM bare),
tested AS (
    SELECT *, list_position([regexp_full_match(f[i], patterns[i]) FOR i IN range(1, len(patterns) + 1)], false) AS bad
    FROM split
)
SELECT
    line_id, dump_name, received_at, raw_line, f,
    CASE
        WHEN patterns IS NULL THEN 'unknown_dump'
        WHEN coalesce(line, '') = '' THEN 'empty'
        WHEN len(f) < len(patterns) THEN 'short'
        WHEN bad IS NOT NULL THEN 'bad_field'
    END AS reason,
    CASE WHEN reason = 'bad_field' THEN bad::INT END AS field_no
FROM tested
