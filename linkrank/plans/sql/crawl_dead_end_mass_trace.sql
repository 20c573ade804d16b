WITH RECURSIVE
e AS (SELECT DISTINCT src_url AS src, dst_url AS dst FROM crawl_links WHERE dst_url IS NOT NULL AND dst_url <> ''),
v AS (SELECT id, count(*) FILTER (WHERE s) AS d FROM (SELECT src AS id, true AS s FROM e UNION ALL SELECT dst, false FROM e) GROUP BY id),
g AS (SELECT count(*)::DOUBLE AS n, (count(*) FILTER (WHERE d > 0))::DOUBLE AS ns, count(*) FILTER (WHERE d = 0) AS nd FROM v),
r(k, id, d, rank, l1, src_mass, dead_mass) AS (
  SELECT 0, id, d, 1.0e0 / g.n, NULL::DOUBLE, g.ns / g.n, NULL::DOUBLE FROM v, g
  UNION ALL
  SELECT k, id, d, rank, sum(abs(rank - prev)) OVER (), coalesce(sum(rank) FILTER (WHERE d > 0) OVER (), 0),
         coalesce(sum(rank) FILTER (WHERE d = 0) OVER (), 0)
  FROM (
    SELECT r.k + 1 AS k, r.id, r.d,
           0.85e0 * coalesce(i.inflow, 0) + (1 - 0.85e0 * r.src_mass) / g.n AS rank, r.rank AS prev
    FROM r CROSS JOIN g
    LEFT JOIN (SELECT e.dst, sum(r2.rank / r2.d) AS inflow FROM e JOIN r r2 ON e.src = r2.id GROUP BY e.dst) i
      ON i.dst = r.id
    WHERE coalesce(r.l1, 1) > 1e-6 AND r.k < 200
  )
)
SELECT DISTINCT k::INTEGER AS iteration, dead_mass AS dead_end_mass, (SELECT nd FROM g)::BIGINT AS dead_ends
FROM r WHERE k >= 1
