WITH t AS (
  SELECT file_name, line_no, value, string_split(value, chr(9)) AS f
  FROM title_lines
  WHERE NOT regexp_full_match(value, '[ \t\r\n\f\v]*') AND NOT regexp_matches(value, '^[ \t\r\n\f\v]*#')
),
l AS (SELECT file_name, line_no, f[1] AS src, f[2] AS dst FROM t WHERE len(f) >= 2 AND f[1] <> '' AND f[2] <> ''),
ends AS (SELECT src AS id, file_name, line_no, 0 AS side FROM l UNION ALL SELECT dst, file_name, line_no, 1 FROM l),
firsts AS (SELECT id, min(struct_pack(file_name, line_no, side)) AS f FROM ends GROUP BY id)
SELECT id, (row_number() OVER (ORDER BY f.file_name, f.line_no, f.side) - 1)::BIGINT AS idx FROM firsts
