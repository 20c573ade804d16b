WITH e AS (SELECT src_url AS src, dst_url AS dst FROM crawl_links WHERE dst_url IS NOT NULL AND dst_url <> ''),
v AS (SELECT src AS id FROM e UNION SELECT dst FROM e)
SELECT id, 1.0e0 / (SELECT count(*) FROM v) AS rank FROM v
