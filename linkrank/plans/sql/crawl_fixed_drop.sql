WITH RECURSIVE
e AS (SELECT DISTINCT src_url AS src, dst_url AS dst FROM crawl_links WHERE dst_url IS NOT NULL AND dst_url <> ''),
v AS (SELECT id, count(*) FILTER (WHERE s) AS d FROM (SELECT src AS id, true AS s FROM e UNION ALL SELECT dst, false FROM e) GROUP BY id),
g AS (SELECT count(*)::DOUBLE AS n, (count(*) FILTER (WHERE d > 0))::DOUBLE AS ns FROM v),
r(k, id, d, rank, src_mass) AS (
  SELECT 0, id, d, 1.0e0 / g.n, g.ns / g.n FROM v, g
  UNION ALL
  SELECT k, id, d, rank, coalesce(sum(rank) FILTER (WHERE d > 0) OVER (), 0)
  FROM (
    SELECT r.k + 1 AS k, r.id, r.d, 0.85e0 * coalesce(i.inflow, 0) + 0.15e0 / g.n AS rank
    FROM r CROSS JOIN g
    LEFT JOIN (SELECT e.dst, sum(r2.rank / r2.d) AS inflow FROM e JOIN r r2 ON e.src = r2.id GROUP BY e.dst) i
      ON i.dst = r.id
    WHERE r.k < 10
  )
)
SELECT id, rank, printf('%s has rank: %.9f.', id, rank) AS line FROM r WHERE k = 10
