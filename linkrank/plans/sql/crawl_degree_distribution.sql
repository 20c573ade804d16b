WITH e AS (SELECT DISTINCT src_url AS src, dst_url AS dst FROM crawl_links WHERE dst_url IS NOT NULL AND dst_url <> ''),
v AS (SELECT src AS id FROM e UNION SELECT dst FROM e),
d AS (SELECT v.id, count(e.dst) AS out_degree FROM v LEFT JOIN e ON e.src = v.id GROUP BY v.id)
SELECT out_degree::BIGINT AS out_degree, count(*)::BIGINT AS vertices FROM d GROUP BY out_degree
