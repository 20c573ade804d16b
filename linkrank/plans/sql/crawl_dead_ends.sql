WITH e AS (SELECT src_url AS src, dst_url AS dst FROM crawl_links WHERE dst_url IS NOT NULL AND dst_url <> '')
SELECT DISTINCT dst AS id FROM e WHERE dst NOT IN (SELECT src FROM e)
