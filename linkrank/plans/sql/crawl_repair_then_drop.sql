WITH RECURSIVE e AS (SELECT DISTINCT src_url AS src, dst_url AS dst FROM crawl_links WHERE dst_url IS NOT NULL AND dst_url <> ''),
deg AS (SELECT src, count(*) AS d FROM e GROUP BY src),
ranges AS (SELECT src, sum(d) OVER (ORDER BY src ROWS UNBOUNDED PRECEDING) - d AS lo,
                  sum(d) OVER (ORDER BY src ROWS UNBOUNDED PRECEDING) AS hi FROM deg),
dead AS (SELECT DISTINCT dst AS id FROM e WHERE dst NOT IN (SELECT src FROM e)),
tickets AS (SELECT id, (('0x' || substr(md5('42:' || id), 1, 15))::BIGINT) % (SELECT sum(d) FROM deg) AS ticket FROM dead),
added AS (SELECT t.id AS src, r.src AS dst FROM tickets t JOIN ranges r ON t.ticket >= r.lo AND t.ticket < r.hi),
ge AS (SELECT src, dst FROM e UNION ALL SELECT src, dst FROM added),
v AS (SELECT id, count(*) FILTER (WHERE s) AS d FROM (SELECT src AS id, true AS s FROM ge UNION ALL SELECT dst, false FROM ge) GROUP BY id),
g AS (SELECT count(*)::DOUBLE AS n, (count(*) FILTER (WHERE d > 0))::DOUBLE AS ns FROM v),
r(k, id, d, rank, l1, src_mass) AS (
  SELECT 0, id, d, 1.0e0 / g.n, NULL::DOUBLE, g.ns / g.n FROM v, g
  UNION ALL
  SELECT k, id, d, rank, sum(abs(rank - prev)) OVER (), coalesce(sum(rank) FILTER (WHERE d > 0) OVER (), 0)
  FROM (
    SELECT r.k + 1 AS k, r.id, r.d, 0.85e0 * coalesce(i.inflow, 0) + 0.15e0 / g.n AS rank, r.rank AS prev
    FROM r CROSS JOIN g
    LEFT JOIN (SELECT x.dst, sum(r2.rank / r2.d) AS inflow FROM ge x JOIN r r2 ON x.src = r2.id GROUP BY x.dst) i
      ON i.dst = r.id
    WHERE coalesce(r.l1, 1) > 1e-6 AND r.k < 200
  )
)
SELECT id, rank FROM r WHERE k = (SELECT max(k) FROM r)
