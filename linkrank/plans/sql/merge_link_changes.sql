WITH valid AS (
  SELECT DISTINCT ON (change_id) change_id, src_url AS src, dst_url AS dst,
         lower(regexp_replace(op, '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g')) AS op, changed_at
  FROM link_changes
  WHERE lower(regexp_replace(op, '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g')) IN ('add', 'remove')
    AND dst_url IS NOT NULL AND dst_url <> ''
),
state AS (SELECT src, dst, arg_max(op, (changed_at, change_id)) AS op FROM valid GROUP BY src, dst),
e AS (SELECT DISTINCT src_url AS src, dst_url AS dst FROM crawl_links WHERE dst_url IS NOT NULL AND dst_url <> '')
SELECT coalesce(e.src, state.src) AS src, coalesce(e.dst, state.dst) AS dst
FROM e FULL OUTER JOIN state ON e.src = state.src AND e.dst = state.dst
WHERE state.op = 'add' OR (state.op IS NULL AND e.src IS NOT NULL)
