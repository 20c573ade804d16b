WITH e AS (SELECT DISTINCT src_url AS src, dst_url AS dst FROM crawl_links WHERE dst_url IS NOT NULL AND dst_url <> ''),
deg AS (SELECT src, count(*) AS d FROM e GROUP BY src),
ranges AS (SELECT src, sum(d) OVER (ORDER BY src ROWS UNBOUNDED PRECEDING) - d AS lo,
                  sum(d) OVER (ORDER BY src ROWS UNBOUNDED PRECEDING) AS hi FROM deg),
dead AS (SELECT DISTINCT dst AS id FROM e WHERE dst NOT IN (SELECT src FROM e)),
tickets AS (SELECT id, (('0x' || substr(md5('42:' || id), 1, 15))::BIGINT) % (SELECT sum(d) FROM deg) AS ticket FROM dead),
added AS (SELECT t.id AS src, r.src AS dst FROM tickets t JOIN ranges r ON t.ticket >= r.lo AND t.ticket < r.hi)
SELECT src, dst FROM added
