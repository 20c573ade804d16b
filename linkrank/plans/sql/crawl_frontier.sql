WITH f AS (
  SELECT src_url AS id, max(seen_at) AS last_fetched, arg_max(http_status, (seen_at, http_status)) AS last_status
  FROM crawl_links GROUP BY src_url
)
SELECT r.id, r.rank, r.in_degree, f.last_fetched, f.last_status
FROM {crawl_pagerank} r LEFT JOIN f USING (id)
WHERE f.id IS NULL OR f.last_status >= 400
