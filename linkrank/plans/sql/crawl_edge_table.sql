SELECT src_url AS src, dst_url AS dst,
       min(seen_at) AS first_seen, max(seen_at) AS last_seen, count(*)::BIGINT AS observations
FROM crawl_links
WHERE dst_url IS NOT NULL AND dst_url <> ''
GROUP BY src_url, dst_url
