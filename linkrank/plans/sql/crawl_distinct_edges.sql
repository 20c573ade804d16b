SELECT DISTINCT src_url AS src, dst_url AS dst
FROM crawl_links
WHERE dst_url IS NOT NULL AND dst_url <> ''
