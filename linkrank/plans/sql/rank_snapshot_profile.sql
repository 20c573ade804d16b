WITH clean AS (
  SELECT snapshot_id, url, max_by(rank, (computed_at, rank)) AS rank, max(computed_at) AS computed_at
  FROM rank_snapshots WHERE rank IS NOT NULL AND NOT isnan(rank) GROUP BY snapshot_id, url
),
raw AS (
  SELECT snapshot_id, count(*)::BIGINT AS rows, count(DISTINCT url)::BIGINT AS urls,
         count(*) FILTER (WHERE rank IS NULL OR isnan(rank))::BIGINT AS bad_ranks
  FROM rank_snapshots GROUP BY snapshot_id
),
rep AS (
  SELECT snapshot_id, count(*)::BIGINT AS republished_urls
  FROM (SELECT snapshot_id, url FROM rank_snapshots GROUP BY snapshot_id, url HAVING count(*) > 1) GROUP BY snapshot_id
),
stats AS (SELECT snapshot_id, sum(rank) AS rank_sum, min(rank) AS min_rank, max(rank) AS max_rank FROM clean GROUP BY snapshot_id)
SELECT raw.snapshot_id, rows, urls, bad_ranks, coalesce(republished_urls, 0)::BIGINT AS republished_urls, rank_sum, min_rank, max_rank
FROM raw LEFT JOIN rep USING (snapshot_id) LEFT JOIN stats USING (snapshot_id)
