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
both_runs AS (SELECT 'repeated' AS run, src, dst FROM l UNION ALL SELECT DISTINCT 'distinct' AS run, src, dst FROM l),
v AS (SELECT run, id, count(*) FILTER (WHERE s) AS d FROM (SELECT run, src AS id, true AS s FROM both_runs UNION ALL SELECT run, dst, false FROM both_runs) GROUP BY run, id),
g AS (SELECT run, count(*)::DOUBLE AS n, (count(*) FILTER (WHERE d > 0))::DOUBLE AS ns FROM v GROUP BY run),
r(run, k, id, d, rank, l1, src_mass) AS (
  SELECT v.run, 0, id, d, 1.0e0 / g.n, NULL::DOUBLE, g.ns / g.n FROM v JOIN g ON v.run = g.run
  UNION ALL
  SELECT run, k, id, d, rank, sum(abs(rank - prev)) OVER (PARTITION BY run),
         coalesce(sum(rank) FILTER (WHERE d > 0) OVER (PARTITION BY run), 0)
  FROM (
    SELECT r.run, r.k + 1 AS k, r.id, r.d, 0.85e0 * coalesce(i.inflow, 0) + (1 - 0.85e0 * r.src_mass) / g.n AS rank, r.rank AS prev
    FROM r JOIN g ON g.run = r.run
    LEFT JOIN (SELECT x.run, x.dst, sum(r2.rank / r2.d) AS inflow FROM both_runs x JOIN r r2 ON x.src = r2.id AND x.run = r2.run GROUP BY x.run, x.dst) i
      ON i.dst = r.id AND i.run = r.run
    WHERE coalesce(r.l1, 1) > 1e-6 AND r.k < 200
  )
),
last AS (SELECT run, max(k) AS k FROM r GROUP BY run),
fin AS (SELECT r.run, r.id, r.rank FROM r JOIN last ON r.run = last.run AND r.k = last.k)
SELECT a.id, a.rank AS rank_repeated, b.rank AS rank_distinct, abs(a.rank - b.rank) AS abs_diff
FROM fin a JOIN fin b ON a.id = b.id AND a.run = 'repeated' AND b.run = 'distinct'
