SELECT time_bucket(INTERVAL 1 HOUR, seen_at) AS window_start,
       count(*)::BIGINT AS links,
       count(DISTINCT src_url)::BIGINT AS pages,
       count(DISTINCT (src_url, dst_url)) FILTER (WHERE dst_url IS NOT NULL AND dst_url <> '')::BIGINT AS distinct_edges
FROM crawl_links GROUP BY 1
