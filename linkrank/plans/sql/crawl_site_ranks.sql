WITH RECURSIVE
p AS (SELECT DISTINCT src_url AS src, dst_url AS dst FROM crawl_links WHERE dst_url IS NOT NULL AND dst_url <> ''),
h AS (
  SELECT src, dst, regexp_extract(src, '^(?s:.*?)://([^/?#\s]*)', 1) AS a, regexp_extract(dst, '^(?s:.*?)://([^/?#\s]*)', 1) AS b FROM p
),
s AS (
  SELECT src, dst, translate(a, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS a,
         translate(b, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS b
  FROM h WHERE a <> '' AND b <> ''
),
u AS (SELECT site, count(DISTINCT url) AS pages FROM (SELECT a AS site, src AS url FROM s UNION ALL SELECT b, dst FROM s) GROUP BY site),
e AS (SELECT a AS src, b AS dst, count(*) AS w FROM s WHERE a <> b GROUP BY ALL),
v AS (SELECT site AS id, coalesce((SELECT sum(w) FROM e WHERE e.src = site), 0) AS d FROM u),
g AS (SELECT count(*)::DOUBLE AS n, (count(*) FILTER (WHERE d > 0))::DOUBLE AS ns FROM v),
r(k, id, d, rank, l1, src_mass) AS (
  SELECT 0, id, d, 1.0e0 / g.n, NULL::DOUBLE, g.ns / g.n FROM v, g
  UNION ALL
  SELECT k, id, d, rank, sum(abs(rank - prev)) OVER (), coalesce(sum(rank) FILTER (WHERE d > 0) OVER (), 0)
  FROM (
    SELECT r.k + 1 AS k, r.id, r.d,
           0.85e0 * coalesce(i.inflow, 0) + (1 - 0.85e0 * r.src_mass) / g.n AS rank, r.rank AS prev
    FROM r CROSS JOIN g
    LEFT JOIN (SELECT e.dst, sum(e.w * r2.rank / r2.d) AS inflow FROM e JOIN r r2 ON e.src = r2.id GROUP BY e.dst) i
      ON i.dst = r.id
    WHERE coalesce(r.l1, 1) > 1e-6 AND r.k < 200
  )
)
SELECT id AS site, pages, rank FROM r JOIN u ON u.site = r.id WHERE k = (SELECT max(k) FROM r)
