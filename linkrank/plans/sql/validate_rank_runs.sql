WITH t AS (
  SELECT file_name, line_no, value, regexp_extract_all(value, '[^ \t\r\n\f\v]+') AS tok
  FROM id_lines
  WHERE NOT regexp_full_match(value, '[ \t\r\n\f\v]*') AND NOT regexp_matches(value, '^[ \t\r\n\f\v]*#')
),
p AS (
  SELECT file_name, line_no, value, tok, len(tok) AS ntok,
         CASE WHEN regexp_full_match(tok[1], '[+-]?[0-9]+') THEN TRY_CAST(tok[1] AS BIGINT) END AS src,
         CASE WHEN len(tok) >= 2 AND regexp_full_match(tok[2], '[+-]?[0-9]+') THEN TRY_CAST(tok[2] AS BIGINT) END AS dst
  FROM t
),
l AS (SELECT file_name, line_no, src, dst, tok FROM p WHERE ntok >= 2 AND src IS NOT NULL AND dst IS NOT NULL),
tt AS (
  SELECT file_name, line_no, value, string_split(value, chr(9)) AS f
  FROM title_lines
  WHERE NOT regexp_full_match(value, '[ \t\r\n\f\v]*') AND NOT regexp_matches(value, '^[ \t\r\n\f\v]*#')
),
lt AS (SELECT file_name, line_no, f[1] AS src, f[2] AS dst FROM tt WHERE len(f) >= 2 AND f[1] <> '' AND f[2] <> ''),
ce AS (SELECT src_url AS src, dst_url AS dst FROM crawl_links WHERE dst_url IS NOT NULL AND dst_url <> ''),
counts AS (
  SELECT 'crawl_links' AS graph, (SELECT count(*) FROM (SELECT src FROM ce UNION SELECT dst FROM ce)) AS n
  UNION ALL SELECT 'id_lines', (SELECT count(*) FROM (SELECT src FROM l UNION SELECT dst FROM l))
  UNION ALL SELECT 'title_lines', (SELECT count(*) FROM (SELECT src FROM lt UNION SELECT dst FROM lt))
)
SELECT run_id, reason IS NULL AS valid, reason FROM (SELECT run_id,
  CASE
    WHEN graph NOT IN ('crawl_links', 'id_lines', 'title_lines') THEN 'bad_graph'
    WHEN damping IS NULL OR damping < 0 OR damping > 1 THEN 'bad_damping'
    WHEN tolerance IS NOT NULL AND iterations IS NOT NULL THEN 'two_stop_rules'
    WHEN tolerance IS NOT NULL AND (tolerance <= 0 OR tolerance >= 1) THEN 'bad_tolerance'
    WHEN iterations IS NOT NULL AND iterations < 0 THEN 'bad_iterations'
    WHEN max_iterations < 1 THEN 'bad_max_iterations'
    WHEN dead_ends NOT IN ('redistribute', 'drop') THEN 'bad_dead_ends'
    WHEN num_nodes IS NOT NULL AND num_nodes < counts.n THEN 'too_few_nodes'
  END AS reason
FROM rank_runs LEFT JOIN counts USING (graph))
