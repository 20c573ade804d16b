WITH RECURSIVE t AS (
  SELECT file_name, line_no, value, string_split(value, chr(9)) AS f
  FROM title_lines
  WHERE NOT regexp_full_match(value, '[ \t\r\n\f\v]*') AND NOT regexp_matches(value, '^[ \t\r\n\f\v]*#')
),
l AS (SELECT file_name, line_no, f[1] AS src, f[2] AS dst FROM t WHERE len(f) >= 2 AND f[1] <> '' AND f[2] <> ''),
v AS (SELECT id, count(*) FILTER (WHERE s) AS d FROM (SELECT src AS id, true AS s FROM l UNION ALL SELECT dst, false FROM l) GROUP BY id),
g AS (SELECT count(*)::DOUBLE AS n, 2 * count(*)::DOUBLE AS m, (count(*) FILTER (WHERE d > 0))::DOUBLE AS ns FROM v),
r(k, id, d, rank, l1, src_mass, c) AS (
  SELECT 0, id, d, 1.0e0 / g.m, NULL::DOUBLE, g.ns / g.m, 1.0e0 / g.m FROM v, g
  UNION ALL
  SELECT k, id, d, rank, sum(abs(rank - prev)) OVER () + (m - n) * abs(c - c_prev),
         coalesce(sum(rank) FILTER (WHERE d > 0) OVER (), 0), c
  FROM (
    SELECT r.k + 1 AS k, r.id, r.d, g.m, g.n, r.c AS c_prev, (1 - 0.85e0 * r.src_mass) / g.m AS c,
           0.85e0 * coalesce(i.inflow, 0) + (1 - 0.85e0 * r.src_mass) / g.m AS rank, r.rank AS prev
    FROM r CROSS JOIN g
    LEFT JOIN (SELECT x.dst, sum(r2.rank / r2.d) AS inflow FROM l x JOIN r r2 ON x.src = r2.id GROUP BY x.dst) i
      ON i.dst = r.id
    WHERE coalesce(r.l1, 1) > 1e-6 AND r.k < 200
  )
)
SELECT id, rank FROM r WHERE k = (SELECT max(k) FROM r)
