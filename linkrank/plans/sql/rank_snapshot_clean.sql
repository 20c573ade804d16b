WITH clean AS (
  SELECT snapshot_id, url, max_by(rank, (computed_at, rank)) AS rank, max(computed_at) AS computed_at
  FROM rank_snapshots WHERE rank IS NOT NULL AND NOT isnan(rank) GROUP BY snapshot_id, url
)
SELECT snapshot_id, url, rank, computed_at FROM clean
