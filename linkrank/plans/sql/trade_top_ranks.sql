WITH RECURSIVE l AS (SELECT o.o_custkey::BIGINT AS src, li.l_partkey::BIGINT AS dst FROM lineitem li JOIN orders o ON li.l_orderkey = o.o_orderkey WHERE o.o_custkey IS NOT NULL AND li.l_partkey IS NOT NULL),
v AS (SELECT id, count(*) FILTER (WHERE s) AS d FROM (SELECT src AS id, true AS s FROM l UNION ALL SELECT dst, false FROM l) GROUP BY id),
g AS (SELECT count(*)::DOUBLE AS n, (count(*) FILTER (WHERE d > 0))::DOUBLE AS ns FROM v),
r(k, id, d, rank, l1, src_mass) AS (
  SELECT 0, id, d, 1.0e0 / g.n, NULL::DOUBLE, g.ns / g.n FROM v, g
  UNION ALL
  SELECT k, id, d, rank, sum(abs(rank - prev)) OVER (), coalesce(sum(rank) FILTER (WHERE d > 0) OVER (), 0)
  FROM (
    SELECT r.k + 1 AS k, r.id, r.d, 0.85e0 * coalesce(i.inflow, 0) + (1 - 0.85e0 * r.src_mass) / g.n AS rank, r.rank AS prev
    FROM r CROSS JOIN g
    LEFT JOIN (SELECT x.dst, sum(r2.rank / r2.d) AS inflow FROM l x JOIN r r2 ON x.src = r2.id GROUP BY x.dst) i
      ON i.dst = r.id
    WHERE coalesce(r.l1, 1) > 1e-6 AND r.k < 200
  )
)
, fin AS (SELECT id, rank FROM r WHERE k = (SELECT max(k) FROM r))
SELECT position::INTEGER AS position, id, rank FROM (SELECT row_number() OVER (ORDER BY rank DESC, id) AS position, id, rank FROM fin) WHERE position <= 10
