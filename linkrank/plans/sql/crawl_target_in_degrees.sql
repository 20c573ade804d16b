SELECT dst_url AS id, count(DISTINCT src_url)::BIGINT AS in_degree
FROM crawl_links WHERE dst_url IS NOT NULL AND dst_url <> '' GROUP BY dst_url
