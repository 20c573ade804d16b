WITH e AS (SELECT DISTINCT src_url AS src, dst_url AS dst FROM crawl_links WHERE dst_url IS NOT NULL AND dst_url <> ''),
v AS (SELECT src AS id FROM e UNION SELECT dst FROM e),
d AS (SELECT src, count(*) AS d FROM e GROUP BY src)
SELECT e.src, e.dst, (1.0e0 / (SELECT count(*) FROM v)) / d.d AS contribution
FROM e JOIN d ON e.src = d.src
