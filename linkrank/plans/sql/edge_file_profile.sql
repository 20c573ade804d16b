WITH ci AS (
  SELECT file_name, line_no, value, tok,
    CASE WHEN regexp_full_match(value, '[ \t\r\n\f\v]*') THEN 'blank'
         WHEN regexp_matches(value, '^[ \t\r\n\f\v]*#') THEN 'comment'
         WHEN len(tok) < 2 THEN 'malformed'
         WHEN NOT regexp_full_match(tok[1], '[+-]?[0-9]+') OR TRY_CAST(tok[1] AS BIGINT) IS NULL
           OR NOT regexp_full_match(tok[2], '[+-]?[0-9]+') OR TRY_CAST(tok[2] AS BIGINT) IS NULL THEN 'malformed'
         ELSE 'edge' END AS kind,
    len(tok) > 2 AS extra
  FROM (SELECT *, regexp_extract_all(value, '[^ \t\r\n\f\v]+') AS tok FROM id_lines)
),
ct AS (
  SELECT file_name, line_no, value,
    CASE WHEN regexp_full_match(value, '[ \t\r\n\f\v]*') THEN 'blank'
         WHEN regexp_matches(value, '^[ \t\r\n\f\v]*#') THEN 'comment'
         WHEN len(f) < 2 OR f[1] = '' OR f[2] = '' THEN 'malformed'
         ELSE 'edge' END AS kind,
    len(f) > 2 AS extra
  FROM (SELECT *, string_split(value, chr(9)) AS f FROM title_lines)
),
c AS (
  SELECT 'id_lines' AS source, file_name, line_no, value, kind, extra FROM ci
  UNION ALL
  SELECT 'title_lines', file_name, line_no, value, kind, extra FROM ct
),
rep AS (
  SELECT source, file_name, line_no,
         row_number() OVER (PARTITION BY source, file_name, value ORDER BY line_no) > 1 AS repeated
  FROM c WHERE kind = 'edge'
)
SELECT c.source, c.file_name,
  count(*)::BIGINT AS lines,
  count(*) FILTER (WHERE kind = 'blank')::BIGINT AS blank_lines,
  count(*) FILTER (WHERE kind = 'comment')::BIGINT AS comment_lines,
  count(*) FILTER (WHERE kind = 'malformed')::BIGINT AS malformed_lines,
  count(*) FILTER (WHERE kind = 'edge')::BIGINT AS edge_lines,
  count(*) FILTER (WHERE kind = 'edge' AND extra)::BIGINT AS extra_lines,
  count(*) FILTER (WHERE rep.repeated)::BIGINT AS repeated_lines
FROM c LEFT JOIN rep ON rep.source = c.source AND rep.file_name = c.file_name AND rep.line_no = c.line_no
GROUP BY c.source, c.file_name
