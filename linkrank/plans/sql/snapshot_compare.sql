WITH clean AS (
  SELECT snapshot_id, url, max_by(rank, (computed_at, rank)) AS rank, max(computed_at) AS computed_at
  FROM rank_snapshots WHERE rank IS NOT NULL AND NOT isnan(rank) GROUP BY snapshot_id, url
),
a AS (SELECT url, rank FROM clean WHERE snapshot_id = 2),
b AS (SELECT url, rank FROM clean WHERE snapshot_id = 3)
SELECT coalesce(a.url, b.url) AS id, a.rank AS rank_a, b.rank AS rank_b,
       abs(coalesce(a.rank, 0) - coalesce(b.rank, 0)) AS abs_diff
FROM a FULL OUTER JOIN b ON a.url = b.url
