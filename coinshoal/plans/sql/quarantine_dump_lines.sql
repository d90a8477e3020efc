-- uses: checked_lines
SELECT line_id, dump_name, reason, field_no, raw_line FROM checked_lines WHERE reason IS NOT NULL
