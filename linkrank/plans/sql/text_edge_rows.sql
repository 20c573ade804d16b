WITH t AS (
  SELECT file_name, line_no, regexp_extract_all(value, '[^ \t\r\n\f\v]+') AS tok
  FROM id_lines
  WHERE NOT regexp_full_match(value, '[ \t\r\n\f\v]*') AND NOT regexp_matches(value, '^[ \t\r\n\f\v]*#')
)
SELECT file_name, line_no, tok[1] AS src, tok[2] AS dst FROM t WHERE len(tok) >= 2
