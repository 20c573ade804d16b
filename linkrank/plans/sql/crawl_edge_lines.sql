SELECT DISTINCT src_url || chr(9) || dst_url AS line
FROM crawl_links
WHERE dst_url IS NOT NULL AND dst_url <> ''
  AND NOT regexp_matches(src_url, '[\t\r\n]') AND NOT regexp_matches(dst_url, '[\t\r\n]')
