WITH RECURSIVE e AS (SELECT DISTINCT src_url AS src, dst_url AS dst FROM crawl_links WHERE dst_url IS NOT NULL AND dst_url <> ''),
v AS (SELECT id, count(*) FILTER (WHERE s) AS d FROM (SELECT src AS id, true AS s FROM e UNION ALL SELECT dst, false FROM e) GROUP BY id),
g AS (SELECT count(*)::DOUBLE AS n, (count(*) FILTER (WHERE d > 0))::DOUBLE AS ns FROM v),
r(k, id, d, rank, l1, src_mass) AS (
  SELECT 0, id, d, 1.0e0 / g.n, NULL::DOUBLE, g.ns / g.n FROM v, g
  UNION ALL
  SELECT k, id, d, rank, sum(abs(rank - prev)) OVER (), coalesce(sum(rank) FILTER (WHERE d > 0) OVER (), 0)
  FROM (
    SELECT r.k + 1 AS k, r.id, r.d, 0.85e0 * coalesce(i.inflow, 0) + (1 - 0.85e0 * r.src_mass) / g.n AS rank, r.rank AS prev
    FROM r CROSS JOIN g
    LEFT JOIN (SELECT x.dst, sum(r2.rank / r2.d) AS inflow FROM e x JOIN r r2 ON x.src = r2.id GROUP BY x.dst) i
      ON i.dst = r.id
    WHERE coalesce(r.l1, 1) > 1e-6 AND r.k < 200
  )
)
, cur AS (SELECT id, rank FROM r WHERE k = (SELECT max(k) FROM r)),
clean AS (
  SELECT snapshot_id, url, max_by(rank, (computed_at, rank)) AS rank, max(computed_at) AS computed_at
  FROM rank_snapshots WHERE rank IS NOT NULL AND NOT isnan(rank) GROUP BY snapshot_id, url
),
snap AS (SELECT url, rank FROM clean WHERE snapshot_id = 3)
SELECT coalesce(cur.id, snap.url) AS id, cur.rank AS rank_current, snap.rank AS rank_snapshot,
       abs(coalesce(cur.rank, 0) - coalesce(snap.rank, 0)) AS abs_diff
FROM cur FULL OUTER JOIN snap ON cur.id = snap.url
