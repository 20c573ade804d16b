WITH ti AS (
  SELECT file_name, line_no, value, regexp_extract_all(value, '[^ \t\r\n\f\v]+') AS tok
  FROM id_lines
  WHERE NOT regexp_full_match(value, '[ \t\r\n\f\v]*') AND NOT regexp_matches(value, '^[ \t\r\n\f\v]*#')
),
ri AS (
  SELECT 'id_lines' AS source, file_name, line_no, value,
         CASE WHEN len(tok) < 2 THEN 'one_token'
              WHEN NOT regexp_full_match(tok[1], '[+-]?[0-9]+') OR TRY_CAST(tok[1] AS BIGINT) IS NULL
                OR NOT regexp_full_match(tok[2], '[+-]?[0-9]+') OR TRY_CAST(tok[2] AS BIGINT) IS NULL
              THEN 'not_integer' END AS reason
  FROM ti
),
tt AS (
  SELECT file_name, line_no, value, string_split(value, chr(9)) AS f
  FROM title_lines
  WHERE NOT regexp_full_match(value, '[ \t\r\n\f\v]*') AND NOT regexp_matches(value, '^[ \t\r\n\f\v]*#')
),
rt AS (
  SELECT 'title_lines' AS source, file_name, line_no, value,
         CASE WHEN len(f) < 2 THEN 'no_tab' WHEN f[1] = '' OR f[2] = '' THEN 'empty_id' END AS reason
  FROM tt
)
SELECT * FROM ri WHERE reason IS NOT NULL
UNION ALL
SELECT * FROM rt WHERE reason IS NOT NULL
