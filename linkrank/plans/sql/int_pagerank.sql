WITH RECURSIVE t AS (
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
g AS (SELECT count(*)::DOUBLE AS n, (count(*) FILTER (WHERE d > 0))::DOUBLE AS ns FROM v),
r(k, id, d, rank, l1, src_mass, retained) AS (
  SELECT 0, id, d, 1.0e0 / g.n, NULL::DOUBLE, g.ns / g.n, NULL::DOUBLE FROM v, g
  UNION ALL
  SELECT k, id, d, rank, sum(abs(rank - prev)) OVER (), coalesce(sum(rank) FILTER (WHERE d > 0) OVER (), 0), retained
  FROM (
    SELECT r.k + 1 AS k, r.id, r.d, 0.85e0 * coalesce(i.inflow, 0) + (1 - 0.85e0 * r.src_mass) / g.n AS rank, r.rank AS prev,
           0.85e0 * r.src_mass AS retained
    FROM r CROSS JOIN g
    LEFT JOIN (SELECT x.dst, sum(r2.rank / r2.d) AS inflow FROM l x JOIN r r2 ON x.src = r2.id GROUP BY x.dst) i
      ON i.dst = r.id
    WHERE coalesce(r.l1, 1) > 1e-6 AND r.k < 200
  )
)
SELECT id, rank FROM r WHERE k = (SELECT max(k) FROM r)
