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
v AS (SELECT id, count(*) FILTER (WHERE s) AS d FROM (SELECT src AS id, true AS s FROM l UNION ALL SELECT dst, false FROM l) GROUP BY id),
g AS (SELECT count(*)::DOUBLE AS n FROM v),
i AS (SELECT sum((1.0e0 / g.n) / v.d) AS inflow FROM l JOIN v ON l.src = v.id CROSS JOIN g)
SELECT 0.85e0 * inflow AS retained, 1 - 0.85e0 * inflow AS leaked FROM i
