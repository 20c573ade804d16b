WITH valid AS (
  SELECT DISTINCT ON (change_id) change_id, src_url AS src, dst_url AS dst,
         lower(regexp_replace(op, '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g')) AS op, changed_at
  FROM link_changes
  WHERE lower(regexp_replace(op, '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g')) IN ('add', 'remove')
    AND dst_url IS NOT NULL AND dst_url <> ''
)
SELECT src, dst, arg_max(op, (changed_at, change_id)) AS op, max(changed_at) AS changed_at,
       arg_max(change_id, (changed_at, change_id)) AS change_id
FROM valid GROUP BY src, dst
