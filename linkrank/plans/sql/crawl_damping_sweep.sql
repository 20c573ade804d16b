WITH RECURSIVE
e AS (SELECT DISTINCT src_url AS src, dst_url AS dst FROM crawl_links WHERE dst_url IS NOT NULL AND dst_url <> ''),
v AS (SELECT id, count(*) FILTER (WHERE s) AS d FROM (SELECT src AS id, true AS s FROM e UNION ALL SELECT dst, false FROM e) GROUP BY id),
g AS (SELECT count(*)::DOUBLE AS n, (count(*) FILTER (WHERE d > 0))::DOUBLE AS ns FROM v),
b AS (SELECT * FROM (VALUES (0.5e0), (0.7e0), (0.85e0), (0.95e0)) t(beta)),
r(beta, k, id, d, rank, l1, src_mass) AS (
  SELECT b.beta, 0, id, d, 1.0e0 / g.n, NULL::DOUBLE, g.ns / g.n FROM v, g, b
  UNION ALL
  SELECT beta, k, id, d, rank, sum(abs(rank - prev)) OVER (PARTITION BY beta),
         coalesce(sum(rank) FILTER (WHERE d > 0) OVER (PARTITION BY beta), 0)
  FROM (
    SELECT r.beta, r.k + 1 AS k, r.id, r.d,
           r.beta * coalesce(i.inflow, 0) + (1 - r.beta * r.src_mass) / g.n AS rank, r.rank AS prev
    FROM r CROSS JOIN g
    LEFT JOIN (SELECT r2.beta, e.dst, sum(r2.rank / r2.d) AS inflow FROM e JOIN r r2 ON e.src = r2.id GROUP BY r2.beta, e.dst) i
      ON i.dst = r.id AND i.beta = r.beta
    WHERE coalesce(r.l1, 1) > 1e-6 AND r.k < 200
  )
),
last AS (SELECT beta, max(k) AS k FROM r GROUP BY beta)
SELECT r.beta AS damping, r.id, r.rank, r.k::INTEGER AS updates
FROM r JOIN last ON r.beta = last.beta AND r.k = last.k
