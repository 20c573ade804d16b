WITH e AS (SELECT DISTINCT src_url AS src, dst_url AS dst FROM crawl_links WHERE dst_url IS NOT NULL AND dst_url <> ''),
v AS (SELECT src AS id FROM e UNION SELECT dst FROM e)
SELECT v.id, count(e.src)::BIGINT AS in_degree
FROM v LEFT JOIN e ON e.dst = v.id
GROUP BY v.id
