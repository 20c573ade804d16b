WITH t AS (
  SELECT file_name, line_no, value, string_split(value, chr(9)) AS f
  FROM title_lines
  WHERE NOT regexp_full_match(value, '[ \t\r\n\f\v]*') AND NOT regexp_matches(value, '^[ \t\r\n\f\v]*#')
),
l AS (SELECT file_name, line_no, f[1] AS src, f[2] AS dst FROM t WHERE len(f) >= 2 AND f[1] <> '' AND f[2] <> ''),
deg AS (SELECT src, count(*) AS d FROM l GROUP BY src),
ranges AS (SELECT src, sum(d) OVER (ORDER BY src ROWS UNBOUNDED PRECEDING) - d AS lo,
                  sum(d) OVER (ORDER BY src ROWS UNBOUNDED PRECEDING) AS hi FROM deg),
total AS (SELECT sum(d) AS e FROM deg),
dead AS (SELECT DISTINCT dst AS id FROM l WHERE dst NOT IN (SELECT src FROM l)),
tickets AS (SELECT id, (('0x' || substr(md5('42:' || id), 1, 15))::BIGINT) % (SELECT e FROM total) AS ticket FROM dead)
SELECT src, dst, false AS added FROM l
UNION ALL
SELECT t.id AS src, r.src AS dst, true AS added FROM tickets t JOIN ranges r ON t.ticket >= r.lo AND t.ticket < r.hi
