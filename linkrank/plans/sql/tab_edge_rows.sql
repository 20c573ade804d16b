WITH t AS (
  SELECT file_name, line_no, value, string_split(value, chr(9)) AS f
  FROM title_lines
  WHERE NOT regexp_full_match(value, '[ \t\r\n\f\v]*') AND NOT regexp_matches(value, '^[ \t\r\n\f\v]*#')
),
l AS (SELECT file_name, line_no, f[1] AS src, f[2] AS dst FROM t WHERE len(f) >= 2 AND f[1] <> '' AND f[2] <> '')
SELECT file_name, line_no, src, dst FROM l
