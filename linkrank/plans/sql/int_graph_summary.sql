WITH t AS (
  SELECT file_name, line_no, value, regexp_extract_all(value, '[^ \t\r\n\f\v]+') AS tok
  FROM id_lines
  WHERE NOT regexp_full_match(value, '[ \t\r\n\f\v]*') AND NOT regexp_matches(value, '^[ \t\r\n\f\v]*#')
),
p AS (
  SELECT file_name, line_no, value, tok, len(tok) AS ntok,
         CASE WHEN regexp_full_match(tok[1], '[+-]?[0-9]+') THEN TRY_CAST(tok[1] AS BIGINT) END AS src,
         CASE WHEN len(tok) >= 2 AND regexp_full_match(tok[2], '[+-]?[0-9]+') THEN TRY_CAST(tok[2] AS BIGINT) END AS dst
  FROM t
),
l AS (SELECT file_name, line_no, src, dst, tok FROM p WHERE ntok >= 2 AND src IS NOT NULL AND dst IS NOT NULL),
v AS (SELECT src AS id FROM l UNION SELECT dst FROM l)
SELECT (SELECT count(*) FROM v)::BIGINT AS num_vertices,
       (SELECT count(*) FROM l)::BIGINT AS num_edges,
       (SELECT count(*) FROM v WHERE id NOT IN (SELECT src FROM l))::BIGINT AS num_dead_ends,
       (SELECT max(id) FROM v)::BIGINT AS max_id
