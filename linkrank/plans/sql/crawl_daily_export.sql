WITH e AS (
  SELECT src_url AS src, dst_url AS dst, CAST(min(seen_at) AT TIME ZONE 'UTC' AS DATE) AS day
  FROM crawl_links WHERE dst_url IS NOT NULL AND dst_url <> '' GROUP BY ALL
),
w AS (
  SELECT day FROM e
  WHERE NOT regexp_matches(src || dst, '[\t\r\n]') AND src <> ''
    AND NOT regexp_matches(src, '^[ \f\v]*#') AND NOT regexp_full_match(src || dst, '[ \f\v]*')
    AND NOT (regexp_full_match(src, '[ \f\v]*') AND regexp_matches(dst, '^[ \f\v]*#'))
)
SELECT day, count(*) AS new_edges, CAST(sum(count(*)) OVER (ORDER BY day) AS BIGINT) AS total_edges FROM w GROUP BY day
